WITH le AS (SELECT DISTINCT * FROM life_expectancy)
SELECT a.country, a.iso3,
       a.life_expectancy AS life_expectancy_1965,
       b.life_expectancy AS life_expectancy_2015,
       CAST(round(CAST(b.life_expectancy AS DECIMAL(18,6)) - CAST(a.life_expectancy AS DECIMAL(18,6)), 2)
            AS DOUBLE) AS life_expectancy_difference
FROM le AS a
LEFT JOIN le AS b ON a.country = b.country AND b.year = 2015
WHERE a.year = 1965
