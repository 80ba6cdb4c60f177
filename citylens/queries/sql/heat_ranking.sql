-- Cities by the mean of their annual means.
-- uses: city_years
SELECT ville, CAST(count(temperature_mean) AS INT) AS n_years, avg(temperature_mean) AS heat,
       CAST(row_number() OVER (ORDER BY round(heat, 6) NULLS LAST, ville) AS INT) AS rank
FROM city_years
GROUP BY ville
