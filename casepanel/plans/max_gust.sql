SELECT date, city, CAST(max(TRY_CAST(trim(replace(gust, 'km/h', '')) AS DECIMAL(18,6))) AS DOUBLE) AS max_gust
FROM (SELECT DISTINCT * FROM weather WHERE city IS NOT NULL) AS w
GROUP BY date, city
