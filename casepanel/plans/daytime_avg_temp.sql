WITH t AS (
    SELECT date, city, TRY_CAST(trim(replace(temp, ' °c', '')) AS DECIMAL(18,6)) AS temp_c
    FROM (SELECT DISTINCT * FROM weather
          WHERE city IS NOT NULL AND time BETWEEN '06:00' AND '18:00') AS w
), s AS (
    SELECT date, city, CAST(sum(temp_c) * 1000000 AS HUGEINT) AS n, count(temp_c) AS d
    FROM t GROUP BY date, city
)
SELECT date, city,
       CASE WHEN n IS NULL OR d = 0 THEN NULL
            ELSE CAST(sign(n) * ((2 * abs(n) * 100 + d::HUGEINT * 1000000)
                                 // (2 * d::HUGEINT * 1000000)) AS DOUBLE) / 100 END AS avg_temp
FROM s
