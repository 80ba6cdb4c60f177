-- The newest value that any accepted response gave for each city's day.
-- uses: archive_days
SELECT ville, date, temp_max, temp_min, precipitation, pluie, neige, fetched_at AS date_import, response_id
FROM archive_days
QUALIFY row_number() OVER (
    PARTITION BY ville, date ORDER BY fetched_at DESC, response_id DESC, day_index DESC
) = 1
