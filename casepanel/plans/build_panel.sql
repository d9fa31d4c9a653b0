WITH cur AS (
    SELECT date, country, confirmed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY date, country
                                     ORDER BY reported_at DESC, confirmed DESC) AS rn
        FROM daily_cases
        WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL
          AND date <= CAST(reported_at AS DATE)
    ) AS ranked
    WHERE rn = 1
), xwalk AS (
    SELECT l.country AS case_name, l.iso3, c.country AS formal_name
    FROM country_lookup AS l LEFT JOIN countries AS c ON l.iso3 = c.iso3
    WHERE l.province IS NULL
), pop AS (
    SELECT country, population FROM country_lookup WHERE province IS NULL
), profile AS (
    SELECT iso3, population_density, median_age_2018,
           CASE capital_city
               WHEN 'Athenai' THEN 'Athens'
               WHEN 'Bruxelles [Brussel]' THEN 'Brussels'
               WHEN 'Bucuresti' THEN 'Bucharest'
               WHEN 'Helsinki [Helsingfors]' THEN 'Helsinki'
               WHEN 'Kyiv' THEN 'Kiev'
               WHEN 'Lisboa' THEN 'Lisbon'
               WHEN 'Luxembourg [Luxemburg/L' THEN 'Luxembourg'
               WHEN 'Praha' THEN 'Prague'
               WHEN 'Roma' THEN 'Rome'
               WHEN 'Wien' THEN 'Vienna'
               WHEN 'Warszawa' THEN 'Warsaw'
               ELSE capital_city END AS capital_city
    FROM countries
), gdp AS (
    SELECT country,
           CASE WHEN gdp IS NULL OR population IS NULL OR population = 0 THEN NULL
                ELSE CAST(sign(gdp) * sign(population)
                          * ((2 * abs(CAST(CAST(gdp AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 100
                              + abs(population::HUGEINT * 1000000))
                             // (2 * abs(population::HUGEINT * 1000000))) AS DOUBLE) / 100
           END AS GDP_per_cap
    FROM (SELECT DISTINCT * FROM economies) AS e WHERE year = 2020
), gini AS (
    SELECT country, gini, year AS last_gini FROM (
        SELECT country, year, gini,
               row_number() OVER (PARTITION BY country ORDER BY year DESC, gini DESC) AS rn
        FROM economies WHERE gini IS NOT NULL) AS g
    WHERE rn = 1
), mort AS (
    SELECT country, mortaliy_under5 AS mortality_under5, year AS last_mortality_u5 FROM (
        SELECT country, year, mortaliy_under5,
               row_number() OVER (PARTITION BY country ORDER BY year DESC, mortaliy_under5 DESC) AS rn
        FROM economies WHERE mortaliy_under5 IS NOT NULL) AS m
    WHERE rn = 1
), le AS (
    SELECT DISTINCT * FROM life_expectancy
), lec AS (
    SELECT a.iso3, a.life_expectancy AS life_expectancy_1965, b.life_expectancy AS life_expectancy_2015,
           CAST(round(CAST(b.life_expectancy AS DECIMAL(18,6)) - CAST(a.life_expectancy AS DECIMAL(18,6)), 2)
                AS DOUBLE) AS life_expectancy_difference
    FROM le AS a LEFT JOIN le AS b ON a.country = b.country AND b.year = 2015
    WHERE a.year = 1965
), rshare AS (
    SELECT x.case_name AS country, r.religion,
           CASE WHEN r.population IS NULL OR p.population IS NULL OR p.population = 0 THEN NULL
                ELSE CAST(sign(r.population) * sign(p.population)
                          * ((2 * abs(r.population::HUGEINT) * 100 * 100 + abs(p.population::HUGEINT))
                             // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100
           END AS believer_percentage
    FROM (SELECT DISTINCT * FROM religions) AS r
    LEFT JOIN xwalk AS x ON r.country = x.formal_name
    LEFT JOIN pop AS p ON x.case_name = p.country
    WHERE r.year = 2020
), tests AS (
    SELECT DISTINCT date, country, entity, tests_performed FROM daily_tests
), w AS (
    SELECT date, city,
           CASE WHEN time BETWEEN '06:00' AND '18:00'
                THEN TRY_CAST(trim(replace(temp, ' °c', '')) AS DECIMAL(18,6)) END AS day_temp,
           TRY_CAST(trim(replace(gust, 'km/h', '')) AS DECIMAL(18,6)) AS gust_kmh,
           CASE WHEN rain = '0.0 mm' THEN 0 ELSE 3 END AS rain_hours,
           CASE WHEN regexp_full_match(trim(replace(humidity, '%', '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(replace(humidity, '%', '')) AS INTEGER) END AS humidity_pct
    FROM (SELECT DISTINCT * FROM weather WHERE city IS NOT NULL) AS raw
), ws AS (
    SELECT date, city, CAST(sum(day_temp) * 1000000 AS HUGEINT) AS n, count(day_temp) AS d,
           CAST(max(gust_kmh) AS DOUBLE) AS max_gust, CAST(sum(rain_hours) AS BIGINT) AS hours_rain,
           avg(humidity_pct) AS humidity
    FROM w GROUP BY date, city
), wd AS (
    SELECT date, city,
           CASE WHEN n IS NULL OR d = 0 THEN NULL
                ELSE CAST(sign(n) * ((2 * abs(n) * 100 + d::HUGEINT * 1000000)
                                     // (2 * d::HUGEINT * 1000000)) AS DOUBLE) / 100 END AS avg_temp,
           max_gust, hours_rain, humidity
    FROM ws
)
SELECT c.date, c.country, c.confirmed,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(sign(c.confirmed) * sign(p.population)
                      * ((2 * abs(c.confirmed::HUGEINT) * 1000000 * 100 + abs(p.population::HUGEINT))
                         // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100 END AS conf_per_mil,
       t.entity, t.tests_performed,
       CASE WHEN t.tests_performed IS NULL OR p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(sign(t.tests_performed) * sign(p.population)
                      * ((2 * abs(t.tests_performed::HUGEINT) * 1000000 * 100 + abs(p.population::HUGEINT))
                         // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100 END AS test_per_mil,
       p.population, pr.population_density, pr.median_age_2018, g.GDP_per_cap,
       gi.gini, gi.last_gini, m.mortality_under5, m.last_mortality_u5,
       l.life_expectancy_1965, l.life_expectancy_2015, l.life_expectancy_difference,
       r.religion, r.believer_percentage,
       wd.avg_temp, wd.max_gust, wd.hours_rain, wd.humidity
FROM cur AS c
LEFT JOIN xwalk AS x ON x.case_name = c.country
LEFT JOIN tests AS t ON t.country = x.case_name AND t.date = c.date
LEFT JOIN pop AS p ON p.country = x.case_name
LEFT JOIN profile AS pr ON pr.iso3 = x.iso3
LEFT JOIN gdp AS g ON g.country = x.formal_name
LEFT JOIN gini AS gi ON gi.country = x.formal_name
LEFT JOIN mort AS m ON m.country = x.formal_name
LEFT JOIN lec AS l ON l.iso3 = x.iso3
LEFT JOIN rshare AS r ON r.country = x.case_name
LEFT JOIN wd ON wd.date = c.date AND wd.city = pr.capital_city
