SELECT country, year, CAST(sum(population) AS BIGINT) AS total,
       CAST(count(CASE WHEN population > 0 THEN 1 END) AS BIGINT) AS groups,
       CASE WHEN sum(population) IS NULL OR sum(population) = 0 THEN NULL
            ELSE 1 - sum(CAST(population AS DOUBLE) * population)
                     / (CAST(sum(population) AS DOUBLE) * sum(population)) END AS diversity
FROM (SELECT DISTINCT * FROM religions) AS r
GROUP BY country, year
