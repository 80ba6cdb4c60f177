-- The runs of dates of the last three years on which a located city lacks an extreme.
-- uses: located_cities, history_days
WITH missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY ville ORDER BY date) AS INT) AS run
    FROM (SELECT *, DATE '2022-09-01' + CAST(unnest(range(1096)) AS INT) AS date FROM located_cities)
    ANTI JOIN (SELECT * FROM history_days WHERE temperature IS NOT NULL) USING (ville, date)
)
SELECT ville, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS n_days,
       latitude, longitude
FROM missing
GROUP BY ville, latitude, longitude, run
