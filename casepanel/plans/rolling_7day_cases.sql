-- over: ingest_daily_cases
SELECT date, country, confirmed,
       CAST(sum(confirmed) OVER w AS BIGINT) AS sum_7d,
       sum(confirmed) OVER w / 7.0 AS avg_7d,
       CAST(count(*) OVER w AS BIGINT) AS days_7d
FROM ingest_daily_cases
WINDOW w AS (PARTITION BY country ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
