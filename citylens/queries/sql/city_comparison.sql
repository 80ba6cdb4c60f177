-- All cities side by side and against their country.
-- uses: weather_view
SELECT ville, pays, latitude, longitude, count(*) AS n_days, avg(temperature) AS temperature_mean,
       stddev_samp(temperature) AS temperature_std, count(*) FILTER (precipitation > 0) AS rainy_days,
       temperature_mean - avg(temperature_mean) OVER (PARTITION BY pays) AS vs_country
FROM weather_view
GROUP BY ville, pays, latitude, longitude
