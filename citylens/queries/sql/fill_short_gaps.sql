-- Every date between a city's first and last temperature, interpolated over gaps of up to three days.
-- uses: history_days
WITH observed AS (
    SELECT ville, date, temperature FROM history_days WHERE temperature IS NOT NULL
), calendar AS (
    SELECT ville, min(date) + CAST(unnest(range(max(date) - min(date) + 1)) AS INT) AS date
    FROM observed
    GROUP BY ville
)
SELECT c.ville, c.date,
       CASE WHEN a.date = b.date THEN a.temperature
            WHEN b.date - a.date <= 4
                THEN a.temperature + (b.temperature - a.temperature) * (c.date - a.date) / (b.date - a.date)
       END AS temperature,
       CASE WHEN a.date = b.date THEN 'observed' WHEN b.date - a.date <= 4 THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM calendar AS c
ASOF JOIN observed AS a ON a.ville = c.ville AND a.date <= c.date
ASOF JOIN observed AS b ON b.ville = c.ville AND b.date >= c.date
