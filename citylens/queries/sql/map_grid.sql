-- The mean of the cities' annual means per five-degree cell.
-- uses: city_years
SELECT CAST(floor(latitude / 5) * 5 AS INT) AS cell_lat, CAST(floor(longitude / 5) * 5 AS INT) AS cell_lon,
       annee, count(*) AS n_cities, avg(temperature_mean) AS temperature_mean,
       avg(precipitation_mean) AS precipitation_mean
FROM city_years JOIN city_locations USING (ville)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
