-- over: ingest_daily_cases
WITH t AS (
    SELECT country, date, max(tests_performed) AS tests FROM daily_tests
    WHERE entity = 'tests performed' AND tests_performed IS NOT NULL
    GROUP BY country, date
)
SELECT c.date, c.country, c.confirmed, t.tests,
       CASE WHEN t.tests = 0 THEN NULL
            ELSE CAST(sign(c.confirmed) * sign(t.tests)
                      * ((2 * abs(c.confirmed::HUGEINT) * 100 * 100 + abs(t.tests::HUGEINT))
                         // (2 * abs(t.tests::HUGEINT))) AS DOUBLE) / 100 END AS positivity_pct
FROM ingest_daily_cases AS c JOIN t ON t.country = c.country AND t.date = c.date
