-- The versions of each city's day and the periods in which they were in force.
-- uses: history_deliveries
WITH flagged AS (
    SELECT *, [temp_max, temp_min, precipitation, pluie, neige] AS measures,
           measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY ville, date ORDER BY date_import, seq)
               AS starts
    FROM history_deliveries
), numbered AS (
    SELECT *, CAST(count_if(starts) OVER (PARTITION BY ville, date ORDER BY date_import, seq) AS INT) AS version
    FROM flagged
)
SELECT ville, date, version, temp_max, temp_min, precipitation, pluie, neige, min(date_import) AS valid_from,
       lead(valid_from) OVER (PARTITION BY ville, date ORDER BY version) AS valid_to, count(*) AS n_deliveries
FROM numbered
GROUP BY ville, date, version, temp_max, temp_min, precipitation, pluie, neige
