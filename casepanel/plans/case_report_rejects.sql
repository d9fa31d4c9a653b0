SELECT date, country, confirmed, reported_at,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN country IS NULL THEN 'null_country'
            WHEN confirmed IS NULL THEN 'null_confirmed'
            ELSE 'date_after_report' END AS reason
FROM daily_cases
WHERE date IS NULL OR country IS NULL OR confirmed IS NULL OR date > CAST(reported_at AS DATE)
