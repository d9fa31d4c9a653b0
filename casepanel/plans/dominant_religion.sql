-- over: religion_share
SELECT country, religion, rel_pop, believer_percentage
FROM (
    SELECT *, row_number() OVER (PARTITION BY country
                                 ORDER BY rel_pop DESC, religion ASC, believer_percentage DESC NULLS LAST) AS rn
    FROM religion_share WHERE country IS NOT NULL AND rel_pop IS NOT NULL
) AS r
WHERE rn = 1
