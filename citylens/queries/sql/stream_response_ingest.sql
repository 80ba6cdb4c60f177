-- Every accepted current-weather response, flattened. Only the JSON text of a number casts to one.
-- uses: current_verdicts
SELECT response_id, ville,
       CASE WHEN NOT json_exists(doc, '$.sys.country') THEN 'Inconnu'
            WHEN json_type(doc, '$.sys.country') = 'VARCHAR' THEN doc ->> '$.sys.country' END AS pays,
       fetched_at AS date_extraction,
       TRY_CAST((doc -> '$.dt')::VARCHAR AS BIGINT) AS timestamp_donnees,
       TRY_CAST((doc -> '$.main.temp')::VARCHAR AS DOUBLE) AS temperature,
       TRY_CAST((doc -> '$.main.temp_min')::VARCHAR AS DOUBLE) AS temp_min,
       TRY_CAST((doc -> '$.main.temp_max')::VARCHAR AS DOUBLE) AS temp_max,
       TRY_CAST((doc -> '$.main.humidity')::VARCHAR AS DOUBLE) AS humidite,
       TRY_CAST((doc -> '$.main.pressure')::VARCHAR AS DOUBLE) AS pression,
       TRY_CAST((doc -> '$.wind.speed')::VARCHAR AS DOUBLE) AS vent_vitesse,
       TRY_CAST((doc -> '$.wind.deg')::VARCHAR AS DOUBLE) AS vent_direction,
       if(json_exists(doc, '$.rain.1h'), TRY_CAST((doc -> '$.rain.1h')::VARCHAR AS DOUBLE), 0)
           AS precipitation,
       TRY_CAST((doc -> '$.clouds.all')::VARCHAR AS DOUBLE) AS couverture_nuageuse,
       if(json_type(doc, '$.weather[0].description') = 'VARCHAR', doc ->> '$.weather[0].description', NULL)
           AS conditions,
       TRY_CAST((doc -> '$.timezone')::VARCHAR AS INT) AS timezone,
       CAST(fetched_at AS DATE) AS date_donnees
FROM current_verdicts
WHERE cause IS NULL
