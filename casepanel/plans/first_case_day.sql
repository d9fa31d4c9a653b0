-- over: ingest_daily_cases
SELECT country, first_case_date, last_date,
       CAST(last_date - first_case_date AS INTEGER) AS days_since_first
FROM (
    SELECT country, min(CASE WHEN confirmed > 0 THEN date END) AS first_case_date, max(date) AS last_date
    FROM ingest_daily_cases GROUP BY country
) AS s
WHERE first_case_date IS NOT NULL
