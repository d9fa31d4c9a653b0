SELECT date, country, confirmed, reported_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY date, country
                                 ORDER BY reported_at DESC, confirmed DESC) AS rn
    FROM daily_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL
      AND date <= CAST(reported_at AS DATE)
) AS ranked
WHERE rn = 1
