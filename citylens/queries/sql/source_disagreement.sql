-- Per city, the differences between snapshots and the archive days that they displace.
-- uses: snapshot_days, history_days
SELECT ville, count(*) AS n_pairs, avg(s.temperature - h.temperature) AS bias,
       avg(abs(s.temperature - h.temperature)) AS mean_abs_error,
       count(*) FILTER (h.precipitation > 0 AND (s.precipitation > 0) IS NOT TRUE) AS missed_rain_days
FROM snapshot_days AS s JOIN history_days AS h USING (ville, date)
GROUP BY ville
