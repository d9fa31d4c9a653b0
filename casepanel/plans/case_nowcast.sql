WITH valid AS (
    SELECT *, date_diff('day', date, CAST(reported_at AS DATE)) AS delay FROM daily_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL AND date <= CAST(reported_at AS DATE)
), asked AS (
    SELECT DISTINCT v.date, n.n FROM valid AS v, range(0, 29) AS n(n) WHERE v.date <= DATE '2021-05-23'
), known AS (
    SELECT date, n, sum(confirmed) AS k FROM (
        SELECT a.date, a.n, v.country, arg_max(v.confirmed, (v.reported_at, v.confirmed)) AS confirmed
        FROM asked AS a JOIN valid AS v ON v.date = a.date AND v.delay <= a.n
        GROUP BY a.date, a.n, v.country) AS c
    GROUP BY date, n
), growth AS (
    SELECT n, (SELECT sum(k) FROM known WHERE n = 28 AND date <= DATE '2021-04-25')
              / CAST(nullif(sum(k), 0) AS DOUBLE) AS growth
    FROM known WHERE date <= DATE '2021-04-25' GROUP BY n
), final AS (
    SELECT date, sum(confirmed) AS k FROM (
        SELECT date, country, arg_max(confirmed, (reported_at, confirmed)) AS confirmed FROM valid GROUP BY date, country) AS c
    GROUP BY date
)
SELECT k.date, CAST(k.n AS INTEGER) AS delay_days, CAST(k.k AS BIGINT) AS known_confirmed,
       CAST(k.k AS DOUBLE) * g.growth AS estimated_confirmed, CAST(f.k AS BIGINT) AS final_confirmed
FROM known AS k LEFT JOIN growth AS g ON g.n = k.n JOIN final AS f ON f.date = k.date
WHERE k.date > DATE '2021-04-25' AND k.n = date_diff('day', k.date, DATE '2021-05-23')
