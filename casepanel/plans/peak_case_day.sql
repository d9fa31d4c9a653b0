-- over: ingest_daily_cases
SELECT country, date AS peak_date, confirmed AS peak_confirmed
FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY confirmed DESC, date ASC) AS rn
    FROM ingest_daily_cases
) AS r
WHERE rn = 1
