SELECT date, time, city,
       CAST(TRY_CAST(trim(replace(temp, ' °c', '')) AS DECIMAL(18,6)) AS DOUBLE) AS temp_c,
       CAST(TRY_CAST(trim(replace(gust, 'km/h', '')) AS DECIMAL(18,6)) AS DOUBLE) AS gust_kmh,
       CAST(TRY_CAST(trim(replace(rain, 'mm', '')) AS DECIMAL(18,6)) AS DOUBLE) AS rain_mm,
       CASE WHEN regexp_full_match(trim(replace(humidity, '%', '')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(replace(humidity, '%', '')) AS INTEGER) END AS humidity_pct
FROM (SELECT DISTINCT * FROM weather WHERE city IS NOT NULL) AS w
