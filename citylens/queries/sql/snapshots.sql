-- The reading that arrived last for each city and run day, with null for non-finite measures.
SELECT seq, ville, pays, date_extraction, timestamp_donnees,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(temp_min), temp_min, NULL) AS temp_min,
       if(isfinite(temp_max), temp_max, NULL) AS temp_max,
       if(isfinite(humidite), humidite, NULL) AS humidite,
       if(isfinite(pression), pression, NULL) AS pression,
       if(isfinite(vent_vitesse), vent_vitesse, NULL) AS vent_vitesse,
       if(isfinite(vent_direction), vent_direction, NULL) AS vent_direction,
       if(isfinite(precipitation), precipitation, NULL) AS precipitation,
       if(isfinite(couverture_nuageuse), couverture_nuageuse, NULL) AS couverture_nuageuse,
       conditions, timezone, date_donnees
FROM current_readings
WHERE ville IS NOT NULL AND date_donnees IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ville, date_donnees ORDER BY seq DESC) = 1
