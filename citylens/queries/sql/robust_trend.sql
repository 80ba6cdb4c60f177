-- The median slope between means of one calendar month in two years.
-- uses: history_days, full_months
WITH slopes AS (
    SELECT ville, (b.mean - a.mean) / (b.annee - a.annee) AS slope
    FROM full_months AS a JOIN full_months AS b USING (ville, mois)
    WHERE a.annee < b.annee
)
SELECT ville, count(slope) AS n_pairs, median(slope) AS trend
FROM (SELECT DISTINCT ville FROM history_days) LEFT JOIN slopes USING (ville)
GROUP BY ville
