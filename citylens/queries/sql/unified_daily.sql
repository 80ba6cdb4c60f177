-- One classified row per city and day; a snapshot displaces the archive's day.
-- uses: snapshot_days, history_days
SELECT ville, date, temperature, temp_min, temp_max, humidite, pression, vent_vitesse, precipitation,
       pluie, neige, couverture_nuageuse, conditions AS description, source_type,
       CASE WHEN temperature >= 30 THEN 1 WHEN temperature <= 0 THEN 5 WHEN temperature > 20 THEN 2
            WHEN temperature > 10 THEN 3 ELSE 4 END AS climat_id
FROM (
    SELECT *, 'current' AS source_type FROM snapshot_days
    UNION ALL BY NAME
    SELECT *, 'historical' AS source_type FROM history_days ANTI JOIN snapshot_days USING (ville, date)
)
