-- The stored history upserted with the last record of each day in the history files.
-- uses: landing_numbers
WITH incoming AS (
    SELECT fields['ville'] AS ville,
           TRY_CAST(regexp_extract(fields['date'], '^\d{4}-\d\d-\d\d') AS DATE) AS date,
           numbers['temp_max'] AS temp_max, numbers['temp_min'] AS temp_min,
           numbers['precipitation'] AS precipitation, numbers['pluie'] AS pluie, numbers['neige'] AS neige,
           TIMESTAMP '2025-09-01' AS date_import
    FROM landing_numbers
    WHERE folder = 'historical' AND ville IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ville, date ORDER BY file_name DESC, place DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM history_store ANTI JOIN incoming USING (ville, date)
