SELECT date, city, CAST(sum(CASE WHEN rain = '0.0 mm' THEN 0 ELSE 3 END) AS BIGINT) AS hours_rain
FROM (SELECT DISTINCT * FROM weather WHERE city IS NOT NULL) AS w
GROUP BY date, city
