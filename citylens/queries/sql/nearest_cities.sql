-- Each located city's three nearest cities with a temperature, by brute force and the haversine formula.
-- uses: history_days
WITH places AS (
    SELECT ville, radians(latitude) AS north, radians(longitude) AS east, avg(temperature) AS mean
    FROM city_locations LEFT JOIN history_days USING (ville)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
), pairs AS (
    SELECT a.ville, b.ville AS neighbour,
           2 * 6371 * asin(least(1, sqrt(
               sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
           ))) AS distance_km,
           a.mean AS temperature_mean, b.mean AS neighbour_temperature_mean
    FROM places AS a JOIN places AS b ON a.ville <> b.ville AND b.mean IS NOT NULL
)
SELECT ville,
       CAST(row_number() OVER (PARTITION BY ville ORDER BY round(distance_km, 6), neighbour) AS INT) AS rank,
       * EXCLUDE (ville)
FROM pairs
QUALIFY rank <= 3
