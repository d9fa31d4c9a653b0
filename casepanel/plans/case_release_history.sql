WITH valid AS (
    SELECT *, CAST(date_trunc('month', reported_at) AS DATE) AS month FROM daily_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL AND date <= CAST(reported_at AS DATE)
), months AS (
    SELECT country, month, lag(month) OVER (PARTITION BY country ORDER BY month) AS previous
    FROM (SELECT DISTINCT country, month FROM valid) AS m
), known AS (
    SELECT m.country, m.month, v.date, arg_max(v.confirmed, (v.reported_at, v.confirmed)) AS confirmed
    FROM months AS m JOIN valid AS v ON v.country = m.country AND v.month <= m.month
    GROUP BY m.country, m.month, v.date
)
SELECT m.country, m.month, CAST(sum(now.confirmed) AS BIGINT) AS total_confirmed,
       CAST(sum(CASE WHEN old.date IS NULL THEN now.confirmed ELSE 0 END) AS BIGINT) AS added_confirmed,
       CAST(sum(CASE WHEN old.date IS NULL THEN 0 ELSE now.confirmed - old.confirmed END) AS BIGINT) AS revised_confirmed,
       CAST(count(*) FILTER (WHERE now.confirmed <> old.confirmed) AS BIGINT) AS revised_days
FROM months AS m
JOIN known AS now ON now.country = m.country AND now.month = m.month
LEFT JOIN known AS old ON old.country = m.country AND old.month = m.previous AND old.date = now.date
GROUP BY m.country, m.month
