-- Every snapshot beside its city's statistics.
-- uses: snapshots, city_statistics
SELECT * EXCLUDE (seq, n_days, first_date, last_date) REPLACE (
    coalesce(variabilite_climatique, 0) AS variabilite_climatique,
    coalesce(stabilite_climatique, 1) AS stabilite_climatique
)
FROM snapshots LEFT JOIN city_statistics USING (ville)
