-- The fact after landed days were loaded over the stored history; stored cities are numbered first.
-- uses: history_upsert
SELECT CAST(dense_rank() OVER (ORDER BY ville NOT IN (SELECT ville FROM history_store), ville) AS INT)
           AS ville_id,
       strftime(date, '%Y%m%d') AS date_id, ville,
       CASE WHEN temperature >= 30 THEN 1 WHEN temperature <= 0 THEN 5 WHEN temperature > 20 THEN 2
            WHEN temperature > 10 THEN 3 ELSE 4 END AS climat_id,
       temperature, new.temp_max, new.temp_min, new.precipitation, new.pluie, new.neige,
       CASE WHEN old.ville IS NULL THEN 'inserted'
            WHEN (new.temp_max, new.temp_min, new.precipitation, new.pluie, new.neige) IS DISTINCT FROM
                 (old.temp_max, old.temp_min, old.precipitation, old.pluie, old.neige) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT *, (temp_max + temp_min) / 2 AS temperature FROM history_upsert) AS new
LEFT JOIN history_store AS old USING (ville, date)
