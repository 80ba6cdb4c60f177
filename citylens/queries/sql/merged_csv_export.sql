-- The records of the two merged tables and of the analysis, with null for NaN and for empty text.
-- uses: merge_and_analyse
SELECT 'climate_analysis' AS table_name, ville, date_donnees AS date, * EXCLUDE (ville, date_donnees)
FROM merge_and_analyse
UNION ALL BY NAME
SELECT 'current_global' AS table_name, date_donnees AS date, * EXCLUDE (date_donnees) FROM merge_current
UNION ALL BY NAME
SELECT 'historical_global' AS table_name, nullif(ville, '') AS ville, date,
       nullif(temp_max, 'NaN') AS temp_max, nullif(temp_min, 'NaN') AS temp_min,
       nullif(precipitation, 'NaN') AS precipitation, nullif(pluie, 'NaN') AS pluie, nullif(neige, 'NaN') AS neige,
       date_import
FROM merge_history
