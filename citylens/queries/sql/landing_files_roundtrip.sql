-- The fact of the extracted snapshots and days, as CSV files carry them, and of the stored history.
-- uses: extract_current, extract_history
WITH candidates AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(timestamp_donnees / 86400) AS INT) AS date, 'current' AS source_type,
           concat(date_donnees, '_', ville, '.csv') AS file_name
    FROM extract_current
    WHERE timestamp_donnees IS NOT NULL AND ville <> ''
    UNION ALL BY NAME
    SELECT *, (temp_max + temp_min) / 2 AS temperature, 'historical' AS source_type
    FROM (
        SELECT *, slug || '_historical.csv' AS file_name FROM extract_history WHERE ville <> ''
        UNION ALL BY NAME
        SELECT * FROM history_store
    )
)
SELECT CAST(dense_rank() OVER (ORDER BY ville) AS INT) AS ville_id, strftime(date, '%Y%m%d') AS date_id,
       CASE WHEN temperature >= 30 THEN 1 WHEN temperature <= 0 THEN 5 WHEN temperature > 20 THEN 2
            WHEN temperature > 10 THEN 3 ELSE 4 END AS climat_id,
       temperature, temp_min, temp_max, humidite, pression, vent_vitesse, precipitation, pluie, neige,
       couverture_nuageuse, nullif(conditions, '') AS description, source_type, ville, file_name
FROM candidates
QUALIFY row_number() OVER (PARTITION BY ville, date ORDER BY date_donnees NULLS LAST, day_index DESC NULLS LAST) = 1
