SELECT 'country_lookup' AS source, country AS key_value, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT (uid, country, province, iso3, population)) AS BIGINT) AS distinct_rows
FROM country_lookup WHERE province IS NULL GROUP BY country HAVING count(*) >= 2
UNION ALL
SELECT 'countries', iso3, count(*),
       count(DISTINCT (country, iso3, capital_city, life_expectancy, population_density, median_age_2018))
FROM countries WHERE iso3 IS NOT NULL GROUP BY iso3 HAVING count(*) >= 2
UNION ALL
SELECT 'economies', concat_ws('|', country, CAST(year AS VARCHAR)), count(*),
       count(DISTINCT (country, year, gdp, population, gini, mortaliy_under5))
FROM economies GROUP BY country, year HAVING count(*) >= 2
UNION ALL
SELECT 'life_expectancy', concat_ws('|', country, CAST(year AS VARCHAR)), count(*),
       count(DISTINCT (country, iso3, year, life_expectancy))
FROM life_expectancy GROUP BY country, year HAVING count(*) >= 2
UNION ALL
SELECT 'religions', concat_ws('|', CAST(year AS VARCHAR), country, religion), count(*),
       count(DISTINCT (year, country, religion, population))
FROM religions GROUP BY year, country, religion HAVING count(*) >= 2
