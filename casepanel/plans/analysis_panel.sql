-- over: repaired_cases as daily_cases, build_panel
SELECT date, country, max(confirmed) AS confirmed,
       CASE WHEN coalesce(max(population), 0) = 0 THEN NULL
            ELSE CAST(sign(max(confirmed)) * sign(max(population))
                      * ((2 * abs(max(confirmed)::HUGEINT) * 1000000 * 100 + abs(max(population)::HUGEINT))
                         // (2 * abs(max(population)::HUGEINT))) AS DOUBLE) / 100 END AS conf_per_mil,
       max(CASE WHEN lower(regexp_replace(trim(entity), ' +', ' ', 'g')) = 'tests performed' THEN tests_performed END) AS tests_performed,
       max(CASE WHEN lower(regexp_replace(trim(entity), ' +', ' ', 'g')) = 'samples tested' THEN tests_performed END) AS samples_tested,
       max(CASE WHEN lower(regexp_replace(trim(entity), ' +', ' ', 'g')) = 'people tested' THEN tests_performed END) AS people_tested,
       max(CASE WHEN lower(regexp_replace(trim(entity), ' +', ' ', 'g')) = 'units unclear' THEN tests_performed END) AS units_unclear,
       max(population) AS population,
       max(population_density) AS population_density,
       max(median_age_2018) AS median_age_2018,
       max(GDP_per_cap) AS GDP_per_cap,
       max(gini) AS gini,
       max(last_gini) AS last_gini,
       max(mortality_under5) AS mortality_under5,
       max(last_mortality_u5) AS last_mortality_u5,
       max(life_expectancy_1965) AS life_expectancy_1965,
       max(life_expectancy_2015) AS life_expectancy_2015,
       max(life_expectancy_difference) AS life_expectancy_difference,
       max(CASE WHEN lower(religion) = 'christianity' THEN believer_percentage END) AS christianity,
       max(CASE WHEN lower(religion) = 'islam' THEN believer_percentage END) AS islam,
       max(CASE WHEN lower(religion) = 'unaffiliated religions' THEN believer_percentage END) AS unaffiliated_religions,
       max(CASE WHEN lower(religion) = 'hinduism' THEN believer_percentage END) AS hinduism,
       max(CASE WHEN lower(religion) = 'buddhism' THEN believer_percentage END) AS buddhism,
       max(CASE WHEN lower(religion) = 'folk religions' THEN believer_percentage END) AS folk_religions,
       max(CASE WHEN lower(religion) = 'other religions' THEN believer_percentage END) AS other_religions,
       max(CASE WHEN lower(religion) = 'judaism' THEN believer_percentage END) AS judaism,
       max(avg_temp) AS avg_temp,
       max(max_gust) AS max_gust,
       max(hours_rain) AS hours_rain,
       max(humidity) AS humidity
FROM build_panel GROUP BY date, country
