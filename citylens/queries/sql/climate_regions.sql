-- The cities that chains of like neighbours reach, each region named after its first city.
-- uses: history_days, nearest_cities
WITH RECURSIVE links AS (
    SELECT unnest([ville, neighbour]) AS here, unnest([neighbour, ville]) AS there
    FROM nearest_cities
    WHERE abs(temperature_mean - neighbour_temperature_mean) <= 2
), cities AS (
    SELECT ville, avg(temperature) AS temperature_mean
    FROM history_days JOIN city_locations USING (ville)
    WHERE temperature IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ville
), reached AS (
    SELECT ville, ville AS here FROM cities
    UNION
    SELECT ville, there FROM reached JOIN links USING (here)
)
SELECT ville, temperature_mean, min(here) AS region, count(*) AS n_cities
FROM cities JOIN reached USING (ville)
GROUP BY ALL
