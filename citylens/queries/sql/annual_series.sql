-- The annual means of the seven warmest cities, one row per year.
-- uses: city_years, heat_ranking
WITH years AS (
    SELECT annee, map(list(ville), list(temperature_mean)) AS means,
           (SELECT list(ville ORDER BY round(heat, 6) DESC, ville) FROM heat_ranking WHERE heat IS NOT NULL)
               AS warmest
    FROM city_years
    GROUP BY annee
)
SELECT annee,
       warmest[1] AS ville_1, means[warmest[1]] AS temperature_1,
       warmest[2] AS ville_2, means[warmest[2]] AS temperature_2,
       warmest[3] AS ville_3, means[warmest[3]] AS temperature_3,
       warmest[4] AS ville_4, means[warmest[4]] AS temperature_4,
       warmest[5] AS ville_5, means[warmest[5]] AS temperature_5,
       warmest[6] AS ville_6, means[warmest[6]] AS temperature_6,
       warmest[7] AS ville_7, means[warmest[7]] AS temperature_7
FROM years
