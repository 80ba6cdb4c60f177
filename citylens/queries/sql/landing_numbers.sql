-- The landing records with a second map of the fields that are finite numbers.
-- uses: landing_records
SELECT *, map_from_entries([
    (entry.key, TRY_CAST(entry.value AS DOUBLE))
    FOR entry IN map_entries(fields) IF isfinite(TRY_CAST(entry.value AS DOUBLE))
]) AS numbers
FROM landing_records
