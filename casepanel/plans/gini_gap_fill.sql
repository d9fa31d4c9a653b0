WITH known AS (
    SELECT country, year, max(gini) AS v FROM economies WHERE gini IS NOT NULL GROUP BY country, year
), span AS (
    SELECT country, min(year) AS lo, max(year) AS hi FROM known GROUP BY country HAVING count(*) >= 2
), grid AS (
    SELECT country, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM span
), framed AS (
    SELECT g.country, g.year, k.v,
           (SELECT max(year) FROM known AS b WHERE b.country = g.country AND b.year <= g.year) AS py,
           (SELECT min(year) FROM known AS a WHERE a.country = g.country AND a.year >= g.year) AS qy
    FROM grid AS g LEFT JOIN known AS k ON k.country = g.country AND k.year = g.year
)
SELECT f.country, f.year,
       coalesce(f.v, p.v + (q.v - p.v) * (f.year - f.py) / (f.qy - f.py)) AS gini,
       f.v IS NULL AS interpolated
FROM framed AS f
JOIN known AS p ON p.country = f.country AND p.year = f.py
JOIN known AS q ON q.country = f.country AND q.year = f.qy
