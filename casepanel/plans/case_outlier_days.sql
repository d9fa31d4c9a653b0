-- over: ingest_daily_cases
WITH med AS (
    SELECT country, median(confirmed) AS m FROM ingest_daily_cases GROUP BY country
), dev AS (
    SELECT c.date, c.country, c.confirmed, med.m, abs(c.confirmed - med.m) AS ad
    FROM ingest_daily_cases AS c JOIN med ON med.country = c.country
), mad AS (
    SELECT country, median(ad) AS mad FROM dev GROUP BY country
)
SELECT dev.date, dev.country, dev.confirmed, CAST(dev.m AS DOUBLE) AS median, CAST(mad.mad AS DOUBLE) AS mad
FROM dev JOIN mad ON mad.country = dev.country
WHERE mad.mad > 0 AND dev.ad > 5 * mad.mad
