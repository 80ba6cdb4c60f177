-- The stored history upserted with the extracted days.
-- uses: extract_history
WITH incoming AS (
    SELECT * EXCLUDE (slug, day_index), TIMESTAMP '2025-09-01' AS date_import
    FROM extract_history
    QUALIFY row_number() OVER (PARTITION BY ville, date ORDER BY day_index DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM history_store ANTI JOIN incoming USING (ville, date)
