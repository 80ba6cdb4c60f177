-- Mean temperature and total precipitation per city and month.
-- uses: unified_daily
SELECT ville, CAST(year(date) AS INT) AS annee, CAST(month(date) AS INT) AS mois, count(*) AS n_days,
       avg(temperature) AS temperature_mean, coalesce(sum(precipitation), 0) AS precipitation_total
FROM unified_daily
GROUP BY ALL
