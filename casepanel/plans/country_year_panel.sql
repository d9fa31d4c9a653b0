-- over: ingest_daily_cases, gdp_per_capita_series, country_crosswalk
WITH cases AS (
    SELECT x.formal_name AS country, CAST(year(c.date) AS INTEGER) AS year, CAST(sum(c.confirmed) AS BIGINT) AS confirmed
    FROM ingest_daily_cases AS c
    JOIN (SELECT DISTINCT case_name, formal_name FROM country_crosswalk) AS x ON x.case_name = c.country
    GROUP BY 1, 2
), years AS (
    SELECT c.country, e.year FROM countries AS c JOIN economies AS e ON e.country = c.country
    UNION SELECT c.country, l.year FROM countries AS c JOIN life_expectancy AS l ON l.iso3 = c.iso3
    UNION SELECT c.country, k.year FROM countries AS c JOIN cases AS k ON k.country = c.country
)
SELECT c.country, c.iso3, y.year,
       (SELECT max(g.GDP_per_cap) FROM gdp_per_capita_series AS g WHERE g.country = y.country AND g.year = y.year) AS GDP_per_cap,
       (SELECT max(e.gini) FROM economies AS e WHERE e.country = y.country AND e.year = y.year) AS gini,
       (SELECT max(e.mortaliy_under5) FROM economies AS e WHERE e.country = y.country AND e.year = y.year) AS mortality_under5,
       (SELECT max(l.life_expectancy) FROM life_expectancy AS l WHERE l.iso3 = c.iso3 AND l.year = y.year) AS life_expectancy,
       k.confirmed
FROM years AS y JOIN countries AS c ON c.country = y.country
LEFT JOIN cases AS k ON k.country = y.country AND k.year = y.year
