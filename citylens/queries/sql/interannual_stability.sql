-- Cities by the spread of their annual means.
-- uses: city_years
SELECT ville, CAST(count(temperature_mean) AS INT) AS n_years, stddev_samp(temperature_mean) AS annual_std,
       CAST(row_number() OVER (ORDER BY round(annual_std, 6) NULLS LAST, ville) AS INT) AS rank
FROM city_years
GROUP BY ville
