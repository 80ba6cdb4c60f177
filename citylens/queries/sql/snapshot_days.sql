-- The first snapshot that each city observed on each UTC day.
-- uses: snapshots
SELECT *, DATE '1970-01-01' + CAST(floor(timestamp_donnees / 86400) AS INT) AS date
FROM snapshots
WHERE timestamp_donnees IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ville, date ORDER BY seq) = 1
