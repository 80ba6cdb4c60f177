-- Days with precipitation, rain and snow per city and year.
-- uses: unified_daily
SELECT ville, CAST(year(date) AS INT) AS annee, count(precipitation) AS n_measured,
       count(*) FILTER (precipitation > 0) AS rainy_days, count(*) FILTER (pluie > 0) AS liquid_days,
       count(*) FILTER (neige > 0) AS snow_days, rainy_days / nullif(n_measured, 0) AS rainy_share
FROM unified_daily
GROUP BY ville, annee
