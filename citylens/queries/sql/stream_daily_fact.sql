-- The unified days, however their rows arrived.
-- uses: unified_daily
SELECT ville, date, temperature, temp_min, temp_max, precipitation, climat_id, source_type
FROM unified_daily
