WITH arrived AS (
    SELECT date, country, reported_at, max(confirmed) AS confirmed FROM daily_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL AND date <= CAST(reported_at AS DATE)
    GROUP BY date, country, reported_at
), begun AS (
    SELECT * FROM (
        SELECT *, lag(confirmed) OVER (PARTITION BY date, country ORDER BY reported_at) AS before FROM arrived) AS a
    WHERE before IS DISTINCT FROM confirmed
)
SELECT date, country, confirmed, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY date, country ORDER BY reported_at) AS valid_to
FROM begun
