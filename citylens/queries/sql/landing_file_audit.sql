-- Every landing file with its status, its records and its unusable numbers.
-- uses: landing_files, landing_numbers
WITH faults AS (
    SELECT folder, file_name, len([
        name FOR name IN [
            'temperature', 'temp_min', 'temp_max', 'humidite', 'pression', 'vent_vitesse',
            'precipitation', 'pluie', 'neige', 'couverture_nuageuse'
        ] IF fields[name] IS NOT NULL AND numbers[name] IS NULL
    ]) AS n_bad
    FROM landing_numbers
)
SELECT folder, file_name, status, if(status = 'read', count(n_bad), NULL) AS n_records,
       if(status = 'read', CAST(coalesce(sum(n_bad), 0) AS BIGINT), NULL) AS n_bad_numbers
FROM landing_files LEFT JOIN faults USING (folder, file_name)
GROUP BY folder, file_name, status
