-- over: build_panel
WITH tot AS (
    SELECT country, CAST(sum(confirmed) AS BIGINT) AS total_confirmed
    FROM (SELECT DISTINCT date, country, confirmed FROM build_panel) AS d GROUP BY country
), tst AS (
    SELECT country, CAST(sum(tests_performed) AS BIGINT) AS total_tests
    FROM (SELECT DISTINCT country, date, entity, tests_performed FROM build_panel) AS d GROUP BY country
), att AS (
    SELECT country, CAST(count(DISTINCT date) AS BIGINT) AS days, max(population) AS population,
           max(population_density) AS population_density, max(median_age_2018) AS median_age_2018,
           max(GDP_per_cap) AS GDP_per_cap, max(gini) AS gini, max(mortality_under5) AS mortality_under5,
           max(life_expectancy_2015) AS life_expectancy_2015,
           CAST(count(DISTINCT CASE WHEN avg_temp IS NOT NULL THEN date END) AS BIGINT) AS weather_days
    FROM build_panel GROUP BY country
)
SELECT tot.country, total_confirmed, total_tests, days, population, population_density,
       median_age_2018, GDP_per_cap, gini, mortality_under5, life_expectancy_2015, weather_days
FROM tot LEFT JOIN tst ON tst.country = tot.country LEFT JOIN att ON att.country = tot.country
