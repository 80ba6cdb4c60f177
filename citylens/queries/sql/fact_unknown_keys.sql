-- The unified days keyed by the lookup's cities, with -1 for the others.
-- uses: unified_daily
SELECT ville, CAST(coalesce(number, -1) AS INT) AS ville_id, strftime(date, '%Y%m%d') AS date_id, climat_id,
       temperature, precipitation, source_type
FROM unified_daily
LEFT JOIN (SELECT ville, row_number() OVER (ORDER BY ville) AS number FROM city_locations) USING (ville)
