-- over: ingest_daily_cases
WITH pop AS (
    SELECT country, max(population) AS population FROM country_lookup
    WHERE province IS NULL GROUP BY country
), s AS (
    SELECT date, country,
           CAST(sum(confirmed) OVER (PARTITION BY country ORDER BY date
                RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_14d
    FROM ingest_daily_cases
)
SELECT s.date, s.country, s.cases_14d, p.population,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(sign(s.cases_14d) * sign(p.population)
                      * ((2 * abs(s.cases_14d::HUGEINT) * 100000 * 100 + abs(p.population::HUGEINT))
                         // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100 END AS rate_14d
FROM s LEFT JOIN pop AS p ON p.country = s.country
