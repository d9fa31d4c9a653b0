SELECT country, mortaliy_under5 AS mortality_under5, year AS last_mortality_u5
FROM (
    SELECT country, year, mortaliy_under5,
           row_number() OVER (PARTITION BY country ORDER BY year DESC, mortaliy_under5 DESC) AS rn
    FROM economies WHERE mortaliy_under5 IS NOT NULL
) AS ranked
WHERE rn = 1
