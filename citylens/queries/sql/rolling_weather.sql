-- Means and sums over the last 7, 30 and 365 calendar days.
-- uses: history_days
SELECT ville, date,
       avg(temperature) OVER (city RANGE INTERVAL 6 DAYS PRECEDING) AS temperature_7d,
       avg(temperature) OVER (city RANGE INTERVAL 364 DAYS PRECEDING) AS temperature_365d,
       count(temperature) OVER (city RANGE INTERVAL 364 DAYS PRECEDING) AS n_365d,
       coalesce(sum(precipitation) OVER (city RANGE INTERVAL 29 DAYS PRECEDING), 0) AS precipitation_30d
FROM history_days
WINDOW city AS (PARTITION BY ville ORDER BY date)
