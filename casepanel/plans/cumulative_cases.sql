-- over: ingest_daily_cases
SELECT date, country, confirmed,
       CAST(sum(confirmed) OVER (PARTITION BY country ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM ingest_daily_cases
