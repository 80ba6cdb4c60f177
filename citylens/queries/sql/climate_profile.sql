-- Each city's three means and their z-scores across cities.
-- uses: unified_daily
WITH cities AS (
    SELECT ville, avg(temperature) AS t, avg(temp_max - temp_min) AS a, avg(precipitation) AS p
    FROM unified_daily
    GROUP BY ville
)
SELECT ville, t AS temperature_mean, a AS amplitude_mean, p AS precipitation_mean,
       (t - avg(t) OVER ()) / nullif(stddev_samp(t) OVER (), 0) AS z_temperature,
       (a - avg(a) OVER ()) / nullif(stddev_samp(a) OVER (), 0) AS z_amplitude,
       (p - avg(p) OVER ()) / nullif(stddev_samp(p) OVER (), 0) AS z_precipitation
FROM cities
