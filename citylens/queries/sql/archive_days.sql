-- The validly dated days of all accepted archive responses.
-- uses: archive_verdicts
WITH positions AS (
    SELECT response_id, ville, fetched_at,
           CAST(unnest(range(CAST(json_array_length(arrays[1]) AS INT))) AS INT) AS day_index,
           unnest(arrays[1] ->> '$[*]') AS written,
           TRY_CAST(unnest(arrays[2] -> '$[*]')::VARCHAR AS DOUBLE) AS temp_max,
           TRY_CAST(unnest(arrays[3] -> '$[*]')::VARCHAR AS DOUBLE) AS temp_min,
           TRY_CAST(unnest(arrays[4] -> '$[*]')::VARCHAR AS DOUBLE) AS precipitation,
           TRY_CAST(unnest(arrays[5] -> '$[*]')::VARCHAR AS DOUBLE) AS pluie,
           TRY_CAST(unnest(arrays[6] -> '$[*]')::VARCHAR AS DOUBLE) AS neige
    FROM archive_verdicts
    WHERE cause IS NULL
)
SELECT * EXCLUDE (written), TRY_CAST(regexp_extract(written, '^\d{4}-\d\d-\d\d') AS DATE) AS date
FROM positions
WHERE date IS NOT NULL
