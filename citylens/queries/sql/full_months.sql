-- The mean temperature of each city's months with at least twenty temperatures.
-- uses: history_days
SELECT ville, CAST(year(date) AS INT) AS annee, CAST(month(date) AS INT) AS mois, avg(temperature) AS mean
FROM history_days
GROUP BY ALL
HAVING count(temperature) >= 20
