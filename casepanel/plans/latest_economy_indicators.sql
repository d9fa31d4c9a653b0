WITH names AS (SELECT DISTINCT country FROM economies),
g AS (SELECT country, gdp, year FROM (SELECT country, gdp, year, row_number() OVER (PARTITION BY country ORDER BY year DESC, gdp DESC) AS rn FROM economies WHERE gdp IS NOT NULL) AS x WHERE rn = 1),
p AS (SELECT country, population, year FROM (SELECT country, population, year, row_number() OVER (PARTITION BY country ORDER BY year DESC, population DESC) AS rn FROM economies WHERE population IS NOT NULL) AS x WHERE rn = 1),
gi AS (SELECT country, gini, year FROM (SELECT country, gini, year, row_number() OVER (PARTITION BY country ORDER BY year DESC, gini DESC) AS rn FROM economies WHERE gini IS NOT NULL) AS x WHERE rn = 1),
m AS (SELECT country, mortaliy_under5, year FROM (SELECT country, mortaliy_under5, year, row_number() OVER (PARTITION BY country ORDER BY year DESC, mortaliy_under5 DESC) AS rn FROM economies WHERE mortaliy_under5 IS NOT NULL) AS x WHERE rn = 1)
SELECT n.country, g.gdp, g.year AS gdp_year, p.population, p.year AS population_year,
       gi.gini, gi.year AS gini_year, m.mortaliy_under5 AS mortality_under5, m.year AS mortality_year
FROM names AS n
LEFT JOIN g ON g.country = n.country
LEFT JOIN p ON p.country = n.country
LEFT JOIN gi ON gi.country = n.country
LEFT JOIN m ON m.country = n.country
