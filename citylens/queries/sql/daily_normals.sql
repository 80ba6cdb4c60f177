-- Normals per city and day of a leap year, over the days at most seven positions away.
-- uses: history_days
WITH spread AS (
    SELECT ville, temperature, precipitation,
           DATE '2000-01-01' + CAST(
               (dayofyear(make_date(2000, month(date), day(date))) + 365 + unnest(range(-7, 8))) % 366 AS INT
           ) AS centre
    FROM history_days
)
SELECT ville, CAST(month(centre) AS INT) AS mois, CAST(day(centre) AS INT) AS jour,
       count(temperature) AS n_days, avg(temperature) AS temperature_normal,
       stddev_samp(temperature) AS temperature_std, avg(CAST(precipitation > 0 AS INT)) AS rain_chance
FROM spread
GROUP BY ALL
HAVING count(temperature) > 0
