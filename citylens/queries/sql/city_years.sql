-- Means per city and calendar year.
-- uses: unified_daily
SELECT ville, CAST(year(date) AS INT) AS annee, count(temperature) AS n_days,
       avg(temperature) AS temperature_mean, avg(precipitation) AS precipitation_mean
FROM unified_daily
GROUP BY ALL
