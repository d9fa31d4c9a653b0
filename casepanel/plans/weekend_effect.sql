-- over: calendar_features
SELECT country, weekday_mean, weekend_mean,
       CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS ratio
FROM (
    SELECT country,
           avg(CASE WHEN weekend = 0 THEN confirmed END) AS weekday_mean,
           avg(CASE WHEN weekend = 1 THEN confirmed END) AS weekend_mean,
           count(CASE WHEN weekend = 0 THEN 1 END) AS n0,
           count(CASE WHEN weekend = 1 THEN 1 END) AS n1
    FROM calendar_features GROUP BY country
) AS s
WHERE n0 > 0 AND n1 > 0
