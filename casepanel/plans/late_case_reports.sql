SELECT date, country, confirmed, reported_at,
       CAST(CAST(reported_at AS DATE) - date AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM daily_cases) AS d
WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL
  AND date <= CAST(reported_at AS DATE)
  AND CAST(reported_at AS DATE) - date > 7
