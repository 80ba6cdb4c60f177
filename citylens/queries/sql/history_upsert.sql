-- The stored history upserted with the landed days, and what became of each row.
-- uses: history_days
SELECT incoming.* EXCLUDE (temperature), if(stored.ville IS NULL, 'inserted', 'replaced') AS change
FROM history_days AS incoming LEFT JOIN history_store AS stored USING (ville, date)
UNION ALL
SELECT *, 'kept' FROM history_store ANTI JOIN history_days USING (ville, date)
