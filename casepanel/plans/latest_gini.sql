SELECT country, gini, year AS last_gini
FROM (
    SELECT country, year, gini,
           row_number() OVER (PARTITION BY country ORDER BY year DESC, gini DESC) AS rn
    FROM economies WHERE gini IS NOT NULL
) AS ranked
WHERE rn = 1
