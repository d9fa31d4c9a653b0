SELECT country,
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
           ELSE capital_city END AS capital_city,
       life_expectancy, population_density, median_age_2018, iso3
FROM countries
