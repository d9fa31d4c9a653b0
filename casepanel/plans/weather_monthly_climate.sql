-- over: ingest_weather_readings
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS readings,
       avg(temp_c) AS mean_temp, max(gust_kmh) AS max_gust, sum(rain_mm) AS rain_total,
       avg(humidity_pct) AS mean_humidity
FROM ingest_weather_readings
GROUP BY city, date_trunc('month', date)
