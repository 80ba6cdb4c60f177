-- The listed cities that have both coordinates.
SELECT ville, latitude, longitude
FROM city_locations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND ville IN (SELECT ville FROM city_list)
