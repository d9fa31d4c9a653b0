-- over: ingest_daily_cases
SELECT date, country, confirmed,
       CAST(CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS weekend,
       CAST(quarter(date) - 1 AS INTEGER) AS season
FROM ingest_daily_cases
