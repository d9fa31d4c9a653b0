SELECT date, country, entity, CAST(count(DISTINCT tests_performed) AS BIGINT) AS "values",
       min(tests_performed) AS min_tests, max(tests_performed) AS max_tests
FROM daily_tests
WHERE tests_performed IS NOT NULL
GROUP BY date, country, entity
HAVING count(DISTINCT tests_performed) >= 2
