-- The days of the last accepted response per slug, among listed and located cities.
-- uses: located_cities, archive_verdicts, archive_days
WITH extracts AS (
    SELECT replace(lower(ville), ' ', '_') AS slug, response_id
    FROM archive_verdicts SEMI JOIN located_cities USING (ville)
    WHERE cause IS NULL
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT slug, day_index, ville, date, temp_max, temp_min, precipitation, pluie, neige
FROM extracts JOIN archive_days USING (response_id)
