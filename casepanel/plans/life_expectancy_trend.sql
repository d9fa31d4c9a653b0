SELECT country, iso3, CAST(count(*) AS BIGINT) AS years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(life_expectancy, year) AS slope
FROM (SELECT DISTINCT * FROM life_expectancy) AS l
GROUP BY country, iso3
HAVING count(DISTINCT year) >= 2
