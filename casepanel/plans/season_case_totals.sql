-- over: calendar_features
SELECT country, CAST(year(date) AS INTEGER) AS year, season,
       CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(CASE WHEN weekend = 1 THEN confirmed ELSE 0 END) AS BIGINT) AS weekend_confirmed,
       CAST(count(*) AS BIGINT) AS days
FROM calendar_features
GROUP BY country, year(date), season
