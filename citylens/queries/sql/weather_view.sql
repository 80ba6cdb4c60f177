-- The unified days with their city, calendar fields and amplitude.
-- uses: unified_daily, dim_city, dim_date
SELECT ville, date, ville_id, pays, latitude, longitude, annee, mois, mois_nom, temperature, temp_min,
       temp_max, precipitation, temp_max - temp_min AS amplitude_thermique, source_type
FROM unified_daily JOIN dim_city USING (ville) JOIN dim_date USING (date)
