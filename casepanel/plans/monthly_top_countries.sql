-- over: ingest_daily_cases
SELECT month, month_rank, country, confirmed
FROM (
    SELECT month, country, confirmed,
           CAST(row_number() OVER (PARTITION BY month ORDER BY confirmed DESC, country ASC) AS INTEGER) AS month_rank
    FROM (
        SELECT CAST(date_trunc('month', date) AS DATE) AS month, country, CAST(sum(confirmed) AS BIGINT) AS confirmed
        FROM ingest_daily_cases GROUP BY 1, 2
    ) AS t
) AS r
WHERE month_rank <= 10
