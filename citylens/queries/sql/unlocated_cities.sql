-- The listed cities without both coordinates.
-- uses: located_cities
SELECT ville, count(*) AS n_entries, ville IN (SELECT ville FROM city_locations) AS in_lookup
FROM city_list ANTI JOIN located_cities USING (ville)
GROUP BY ville
