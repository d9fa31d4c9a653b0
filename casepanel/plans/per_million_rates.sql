-- over: ingest_daily_cases
WITH pop AS (SELECT country, population FROM country_lookup WHERE province IS NULL),
tests AS (SELECT DISTINCT date, country, entity, tests_performed FROM daily_tests)
SELECT c.date, c.country, c.confirmed, t.entity, t.tests_performed, p.population,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(sign(c.confirmed) * sign(p.population)
                      * ((2 * abs(c.confirmed::HUGEINT) * 1000000 * 100 + abs(p.population::HUGEINT))
                         // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100 END AS conf_per_mil,
       CASE WHEN t.tests_performed IS NULL OR p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(sign(t.tests_performed) * sign(p.population)
                      * ((2 * abs(t.tests_performed::HUGEINT) * 1000000 * 100 + abs(p.population::HUGEINT))
                         // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100 END AS test_per_mil
FROM ingest_daily_cases AS c
LEFT JOIN tests AS t ON t.country = c.country AND t.date = c.date
LEFT JOIN pop AS p ON p.country = c.country
