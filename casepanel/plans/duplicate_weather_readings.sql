SELECT date, time, city, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT [temp, gust, rain, humidity]) AS BIGINT) AS distinct_readings
FROM weather
WHERE city IS NOT NULL
GROUP BY date, time, city
HAVING count(*) >= 2
