-- over: daytime_avg_temp
WITH d AS (
    SELECT date, city, avg_temp, month(date) AS m FROM daytime_avg_temp WHERE avg_temp IS NOT NULL
), c AS (
    SELECT city, m, avg(avg_temp) AS month_mean, stddev_samp(avg_temp) AS month_sd,
           count(*) AS month_days
    FROM d GROUP BY city, m
)
SELECT d.date, d.city, d.avg_temp, c.month_mean, c.month_sd,
       (d.avg_temp - c.month_mean) / c.month_sd AS z_score, c.month_days
FROM d JOIN c ON d.city = c.city AND d.m = c.m
WHERE c.month_sd > 0 AND abs(d.avg_temp - c.month_mean) > 3 * c.month_sd
