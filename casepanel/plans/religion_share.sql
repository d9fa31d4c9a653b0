WITH xwalk AS (
    SELECT l.country AS case_name, l.iso3, c.country AS formal_name
    FROM country_lookup AS l LEFT JOIN countries AS c ON l.iso3 = c.iso3
    WHERE l.province IS NULL
), pop AS (
    SELECT country, population FROM country_lookup WHERE province IS NULL
)
SELECT x.case_name AS country, r.religion,
       CASE WHEN r.population IS NULL OR p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(sign(r.population) * sign(p.population)
                      * ((2 * abs(r.population::HUGEINT) * 100 * 100 + abs(p.population::HUGEINT))
                         // (2 * abs(p.population::HUGEINT))) AS DOUBLE) / 100
       END AS believer_percentage,
       r.population AS rel_pop, p.population AS total_pop
FROM (SELECT DISTINCT * FROM religions) AS r
LEFT JOIN xwalk AS x ON r.country = x.formal_name
LEFT JOIN pop AS p ON x.case_name = p.country
WHERE r.year = 2020
