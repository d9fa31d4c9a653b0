-- over: country_profile
SELECT p.country, p.capital_city,
       CAST(coalesce(d.weather_days, 0) AS BIGINT) AS weather_days, d.first_date, d.last_date
FROM country_profile AS p
LEFT JOIN (
    SELECT city, count(DISTINCT date) AS weather_days, min(date) AS first_date, max(date) AS last_date
    FROM weather WHERE city IS NOT NULL GROUP BY city
) AS d ON d.city = p.capital_city
