-- Each snapshot with the statistics of the history that had been imported when it was taken.
-- uses: snapshots, history_deliveries
WITH revisions AS (
    SELECT *, lead(date_import) OVER (PARTITION BY ville, date ORDER BY date_import, seq) AS superseded
    FROM history_deliveries
)
SELECT s.ville, s.date_donnees, s.date_extraction, count(r.date) AS n_days,
       avg(r.temp_max) AS temp_max_moyenne, avg(r.temp_min) AS temp_min_moyenne,
       max(r.date_import) AS last_import
FROM snapshots AS s
LEFT JOIN revisions AS r
    ON r.ville = s.ville AND r.date_import <= s.date_extraction
        AND s.date_extraction < coalesce(r.superseded, 'infinity')
GROUP BY ALL
