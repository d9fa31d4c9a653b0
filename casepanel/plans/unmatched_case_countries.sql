-- over: ingest_daily_cases
WITH cases AS (
    SELECT country, CAST(count(*) AS BIGINT) AS case_days FROM ingest_daily_cases GROUP BY country
), lvl AS (
    SELECT country, iso3, population FROM country_lookup WHERE province IS NULL
)
SELECT c.country, c.case_days,
       EXISTS (SELECT 1 FROM lvl WHERE lvl.country = c.country) AS in_lookup,
       EXISTS (SELECT 1 FROM lvl JOIN countries AS k ON k.iso3 = lvl.iso3 WHERE lvl.country = c.country)
           AS has_formal_name,
       EXISTS (SELECT 1 FROM daily_tests AS t WHERE t.country = c.country) AS has_tests,
       EXISTS (SELECT 1 FROM lvl WHERE lvl.country = c.country AND lvl.population IS NOT NULL
                                   AND lvl.population <> 0) AS has_population
FROM cases AS c
