-- over: report_cases_vs_weather
WITH daily AS (
    SELECT country, date, conf_per_mil, avg_temp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY country, date
                                     ORDER BY conf_per_mil DESC, avg_temp DESC) AS rn
        FROM report_cases_vs_weather WHERE conf_per_mil IS NOT NULL
    ) AS r WHERE rn = 1
)
SELECT country, CAST(count(*) AS BIGINT) AS days,
       CASE WHEN stddev_pop(conf_per_mil) > 0 AND stddev_pop(avg_temp) > 0
            THEN corr(conf_per_mil, avg_temp) END AS pearson
FROM daily GROUP BY country HAVING count(*) >= 10
