-- All-time statistics and the stability score per city.
-- uses: history_days
SELECT ville, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
       avg(temp_max) AS temp_max_moyenne, stddev_samp(temp_max) AS temp_max_std,
       avg(temp_min) AS temp_min_moyenne, stddev_samp(temp_min) AS temp_min_std,
       avg(precipitation) AS precipitation_moyenne, coalesce(sum(precipitation), 0) AS precipitation_totale,
       avg(pluie) AS pluie_moyenne, coalesce(sum(pluie), 0) AS pluie_totale,
       avg(neige) AS neige_moyenne, coalesce(sum(neige), 0) AS neige_totale,
       coalesce(temp_max_std, 0) + coalesce(temp_min_std, 0) AS variabilite_climatique,
       1 / (1 + variabilite_climatique) AS stabilite_climatique
FROM history_days
GROUP BY ville
