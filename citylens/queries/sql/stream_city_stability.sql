-- Each city's deviations, stability and rainy days.
-- uses: history_days, city_statistics
SELECT ville, n_days, temp_max_std, temp_min_std, variabilite_climatique, stabilite_climatique, rainy_days
FROM city_statistics
JOIN (
    SELECT ville, count(*) FILTER (precipitation > 0) AS rainy_days FROM history_days GROUP BY ville
) USING (ville)
