-- The last record of each city and run day in the snapshot files.
-- uses: landing_numbers
SELECT fields['ville'] AS ville, fields['pays'] AS pays,
       try_strptime(fields['date_extraction'], '%Y-%m-%d %H:%M:%S') AS date_extraction,
       TRY_CAST(fields['timestamp_donnees'] AS BIGINT) AS timestamp_donnees,
       numbers['temperature'] AS temperature, numbers['temp_min'] AS temp_min,
       numbers['temp_max'] AS temp_max, numbers['humidite'] AS humidite, numbers['pression'] AS pression,
       numbers['vent_vitesse'] AS vent_vitesse, numbers['vent_direction'] AS vent_direction,
       numbers['precipitation'] AS precipitation, numbers['couverture_nuageuse'] AS couverture_nuageuse,
       fields['conditions'] AS conditions, TRY_CAST(fields['timezone'] AS INT) AS timezone,
       TRY_CAST(left(file_name, 10) AS DATE) AS date_donnees
FROM landing_numbers
WHERE folder = 'current' AND ville IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ville, date_donnees ORDER BY file_name DESC, place DESC) = 1
