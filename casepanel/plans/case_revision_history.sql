WITH valid AS (
    SELECT DISTINCT date, country, confirmed, reported_at FROM daily_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL
      AND date <= CAST(reported_at AS DATE)
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY date, country ORDER BY reported_at ASC, confirmed DESC) AS first_rn,
           row_number() OVER (PARTITION BY date, country ORDER BY reported_at DESC, confirmed DESC) AS last_rn
    FROM valid
)
SELECT date, country, CAST(count(*) AS BIGINT) AS reports,
       max(CASE WHEN first_rn = 1 THEN confirmed END) AS first_confirmed,
       max(CASE WHEN last_rn = 1 THEN confirmed END) AS last_confirmed,
       count(DISTINCT confirmed) > 1 AS changed
FROM ordered
GROUP BY date, country
