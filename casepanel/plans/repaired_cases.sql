WITH valid AS (
    SELECT *, lower(regexp_replace(trim(country), ' +', ' ', 'g')) AS form
    FROM daily_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL AND date <= CAST(reported_at AS DATE)
), usual AS (
    SELECT form, country FROM (
        SELECT form, country, row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, country) AS rn
        FROM valid GROUP BY form, country) AS s
    WHERE rn = 1
), official AS (
    SELECT lower(regexp_replace(trim(country), ' +', ' ', 'g')) AS form, min(country) AS country
    FROM country_lookup WHERE province IS NULL GROUP BY 1
)
SELECT date, country, confirmed, reported_at FROM (
    SELECT v.date, coalesce(o.country, u.country) AS country, v.confirmed, v.reported_at,
           row_number() OVER (PARTITION BY v.date, v.form ORDER BY v.reported_at DESC, v.confirmed DESC) AS rn
    FROM valid AS v JOIN usual AS u ON v.form = u.form LEFT JOIN official AS o ON v.form = o.form) AS ranked
WHERE rn = 1
