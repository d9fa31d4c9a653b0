-- over: test_positivity
SELECT date, country, cases_7d, tests_7d, days_7d,
       CASE WHEN tests_7d = 0 THEN NULL
            ELSE CAST(sign(cases_7d) * sign(tests_7d)
                      * ((2 * abs(cases_7d::HUGEINT) * 100 * 100 + abs(tests_7d::HUGEINT))
                         // (2 * abs(tests_7d::HUGEINT))) AS DOUBLE) / 100 END AS positivity_7d_pct
FROM (
    SELECT date, country,
           CAST(sum(confirmed) OVER w AS BIGINT) AS cases_7d,
           CAST(sum(tests) OVER w AS BIGINT) AS tests_7d,
           CAST(count(*) OVER w AS BIGINT) AS days_7d
    FROM test_positivity
    WINDOW w AS (PARTITION BY country ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
