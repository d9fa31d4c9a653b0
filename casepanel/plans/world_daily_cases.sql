-- over: ingest_daily_cases
SELECT date, CAST(sum(confirmed) AS BIGINT) AS world_confirmed, CAST(count(*) AS BIGINT) AS countries
FROM ingest_daily_cases GROUP BY date
