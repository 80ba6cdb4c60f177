-- The observed cities, numbered by name.
-- uses: unified_daily
SELECT CAST(row_number() OVER (ORDER BY ville) AS INT) AS ville_id, ville, coalesce(pays, 'Inconnu') AS pays,
       latitude, longitude
FROM (SELECT DISTINCT ville FROM unified_daily) LEFT JOIN city_locations USING (ville)
