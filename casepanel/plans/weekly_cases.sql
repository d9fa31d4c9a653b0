-- over: ingest_daily_cases
SELECT country, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(count(*) AS BIGINT) AS days
FROM ingest_daily_cases
GROUP BY country, week_start
