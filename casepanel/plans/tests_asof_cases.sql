-- over: ingest_daily_cases
WITH t AS (
    SELECT country, date, max(tests_performed) AS tests_performed FROM daily_tests
    WHERE entity = 'tests performed' AND tests_performed IS NOT NULL
    GROUP BY country, date
)
SELECT c.date, c.country, c.confirmed, t.date AS tests_date, t.tests_performed
FROM ingest_daily_cases AS c
ASOF LEFT JOIN t ON t.country = c.country AND t.date <= c.date
