SELECT l.country AS case_name, l.iso3, c.country AS formal_name
FROM country_lookup AS l
LEFT JOIN countries AS c ON l.iso3 = c.iso3
WHERE l.province IS NULL
