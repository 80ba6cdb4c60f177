-- The newest revision of each day, stored or landed; on a tie the landed one.
-- uses: history_deliveries
SELECT * EXCLUDE (seq)
FROM (SELECT * FROM history_store UNION ALL BY NAME SELECT * FROM history_deliveries)
QUALIFY row_number() OVER (PARTITION BY ville, date ORDER BY date_import DESC, seq DESC NULLS LAST) = 1
