SELECT entity, lower(regexp_replace(trim(entity), ' +', ' ', 'g')) AS normalized,
       CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM daily_tests
WHERE entity IS NOT NULL
GROUP BY entity
