SELECT country,
       CASE WHEN gdp IS NULL OR population IS NULL OR population = 0 THEN NULL
            ELSE CAST(sign(gdp) * sign(population)
                      * ((2 * abs(CAST(CAST(gdp AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100
                          + abs(population::HUGEINT * 1000000))
                         // (2 * abs(population::HUGEINT * 1000000))) AS DOUBLE) / 100
       END AS GDP_per_cap
FROM (SELECT DISTINCT * FROM economies) AS e
WHERE year = 2020
