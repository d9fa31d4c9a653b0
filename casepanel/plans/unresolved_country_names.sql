SELECT 'economies' AS source, country AS name, CAST(count(*) AS BIGINT) AS "rows"
FROM economies WHERE country NOT IN (SELECT country FROM countries WHERE country IS NOT NULL)
GROUP BY country
UNION ALL
SELECT 'religions', country, count(*)
FROM religions WHERE country NOT IN (SELECT country FROM countries WHERE country IS NOT NULL)
GROUP BY country
UNION ALL
SELECT 'life_expectancy', country, count(*)
FROM life_expectancy AS l
GROUP BY country
HAVING bool_and(iso3 IS NULL OR iso3 NOT IN (SELECT iso3 FROM country_lookup
                                             WHERE province IS NULL AND iso3 IS NOT NULL))
