WITH w AS (
    SELECT date, city,
           CASE WHEN time BETWEEN '06:00' AND '18:00'
                THEN TRY_CAST(trim(replace(temp, ' °c', '')) AS DECIMAL(18,6)) END AS day_temp,
           TRY_CAST(trim(replace(gust, 'km/h', '')) AS DECIMAL(18,6)) AS gust_kmh,
           CASE WHEN rain = '0.0 mm' THEN 0 ELSE 3 END AS rain_hours,
           CASE WHEN regexp_full_match(trim(replace(humidity, '%', '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(humidity, '%', '')) AS INTEGER) END AS humidity_pct
    FROM (SELECT DISTINCT * FROM weather WHERE city IS NOT NULL) AS raw
), s AS (
    SELECT date, city, CAST(sum(day_temp) * 1000000 AS HUGEINT) AS n, count(day_temp) AS d,
           CAST(max(gust_kmh) AS DOUBLE) AS max_gust,
           CAST(sum(rain_hours) AS BIGINT) AS hours_rain,
           avg(humidity_pct) AS humidity
    FROM w GROUP BY date, city
)
SELECT date, city,
       CASE WHEN n IS NULL OR d = 0 THEN NULL
            ELSE CAST(sign(n) * ((2 * abs(n) * 100 + d::HUGEINT * 1000000)
                                 // (2 * d::HUGEINT * 1000000)) AS DOUBLE) / 100 END AS avg_temp,
       max_gust, hours_rain, humidity
FROM s
