-- over: ingest_daily_cases
WITH spans AS (
    SELECT country, min(date) AS lo, max(date) AS hi FROM ingest_daily_cases GROUP BY country
), days AS (
    SELECT country, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
)
SELECT d.country, d.date, CAST(coalesce(c.confirmed, 0) AS BIGINT) AS confirmed,
       c.confirmed IS NULL AS filled
FROM days AS d
LEFT JOIN ingest_daily_cases AS c ON c.country = d.country AND c.date = d.date
