-- The landed history rows that have a city and a date, with null for non-finite measures.
SELECT seq, ville, date,
       if(isfinite(temp_max), temp_max, NULL) AS temp_max,
       if(isfinite(temp_min), temp_min, NULL) AS temp_min,
       if(isfinite(precipitation), precipitation, NULL) AS precipitation,
       if(isfinite(pluie), pluie, NULL) AS pluie,
       if(isfinite(neige), neige, NULL) AS neige,
       date_import
FROM history_rows
WHERE ville IS NOT NULL AND date IS NOT NULL
