-- over: ingest_daily_cases
SELECT country, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS days_reported,
       CAST((max(date) - min(date) + 1) - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM (
    SELECT country, date, date - lag(date) OVER (PARTITION BY country ORDER BY date) - 1 AS gap
    FROM ingest_daily_cases
) AS g
GROUP BY country
