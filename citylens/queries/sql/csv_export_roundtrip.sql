-- All readings, with null for NaN and for empty text.
SELECT * REPLACE (
    nullif(ville, '') AS ville,
    nullif(pays, '') AS pays,
    nullif(conditions, '') AS conditions,
    if(isnan(temperature), NULL, temperature) AS temperature,
    if(isnan(temp_min), NULL, temp_min) AS temp_min,
    if(isnan(temp_max), NULL, temp_max) AS temp_max,
    if(isnan(humidite), NULL, humidite) AS humidite,
    if(isnan(pression), NULL, pression) AS pression,
    if(isnan(vent_vitesse), NULL, vent_vitesse) AS vent_vitesse,
    if(isnan(vent_direction), NULL, vent_direction) AS vent_direction,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(couverture_nuageuse), NULL, couverture_nuageuse) AS couverture_nuageuse
)
FROM current_readings
