SELECT date, city,
       avg(CASE WHEN regexp_full_match(trim(replace(humidity, '%', '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(humidity, '%', '')) AS INTEGER) END) AS humidity
FROM (SELECT DISTINCT * FROM weather WHERE city IS NOT NULL) AS w
GROUP BY date, city
