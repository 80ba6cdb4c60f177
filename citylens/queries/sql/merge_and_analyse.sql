-- The merged snapshots beside their cities' statistics over the merged history.
-- uses: merge_current, merge_history
WITH measured AS (
    SELECT ville,
           if(isfinite(temp_max), temp_max, NULL) AS high, if(isfinite(temp_min), temp_min, NULL) AS low,
           if(isfinite(precipitation), precipitation, NULL) AS fall,
           if(isfinite(pluie), pluie, NULL) AS rain, if(isfinite(neige), neige, NULL) AS snow
    FROM merge_history
), cities AS (
    SELECT ville, avg(high) AS temp_max_moyenne, stddev_samp(high) AS temp_max_std,
           avg(low) AS temp_min_moyenne, stddev_samp(low) AS temp_min_std,
           avg(fall) AS precipitation_moyenne, coalesce(sum(fall), 0) AS precipitation_totale,
           avg(rain) AS pluie_moyenne, coalesce(sum(rain), 0) AS pluie_totale,
           avg(snow) AS neige_moyenne, coalesce(sum(snow), 0) AS neige_totale
    FROM measured
    GROUP BY ville
)
SELECT *, coalesce(temp_max_std, 0) + coalesce(temp_min_std, 0) AS variabilite_climatique,
       1 / (1 + variabilite_climatique) AS stabilite_climatique
FROM merge_current LEFT JOIN cities USING (ville)
