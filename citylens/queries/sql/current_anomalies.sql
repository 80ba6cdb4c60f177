-- Each snapshot's temperature among its city's archive days of that calendar month.
-- uses: snapshots, history_days
SELECT s.ville, s.date_donnees, s.temperature, count(h.temperature) AS n_baseline,
       s.temperature - avg(h.temperature) AS anomaly,
       anomaly / nullif(stddev_samp(h.temperature), 0) AS zscore,
       avg(CAST(h.temperature <= s.temperature AS INT)) AS percentile
FROM snapshots AS s
LEFT JOIN history_days AS h ON h.ville = s.ville AND month(h.date) = month(s.date_donnees)
GROUP BY s.ville, s.date_donnees, s.temperature
