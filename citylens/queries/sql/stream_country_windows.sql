-- Distinct observations per country and 24-hour window, the windows starting every six hours.
WITH observations AS (
    SELECT DISTINCT ville, coalesce(pays, 'Inconnu') AS pays, timestamp_donnees, temperature
    FROM current_readings
    WHERE ville IS NOT NULL AND timestamp_donnees IS NOT NULL AND isfinite(temperature)
)
SELECT pays, window_start, count(*) AS n_observations, avg(temperature) AS temperature_mean,
       min(temperature) AS temperature_min, max(temperature) AS temperature_max
FROM (
    SELECT *, (CAST(floor(timestamp_donnees / 21600) AS BIGINT) - unnest(range(4))) * 21600 AS window_start
    FROM observations
)
GROUP BY ALL
