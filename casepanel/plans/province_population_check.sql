WITH s AS (
    SELECT country, count(province) AS provinces,
           sum(CASE WHEN province IS NOT NULL THEN population END) AS province_sum,
           max(CASE WHEN province IS NULL THEN population END) AS country_population
    FROM country_lookup GROUP BY country
)
SELECT country, CAST(provinces AS BIGINT) AS provinces, CAST(province_sum AS BIGINT) AS province_sum,
       country_population,
       CASE WHEN province_sum IS NULL OR country_population IS NULL OR country_population = 0 THEN NULL
            ELSE CAST(sign(province_sum) * sign(country_population)
                      * ((2 * abs(province_sum::HUGEINT) * 100 * 100 + abs(country_population::HUGEINT))
                         // (2 * abs(country_population::HUGEINT))) AS DOUBLE) / 100 END AS coverage_pct
FROM s WHERE provinces > 0
