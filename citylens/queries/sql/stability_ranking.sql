-- Cities by the spread of their daily temperature.
-- uses: unified_daily
SELECT ville, count(temperature) AS n_days, avg(temperature) AS temperature_mean,
       stddev_samp(temperature) AS temperature_std, avg(temp_max - temp_min) AS amplitude_mean,
       CAST(row_number() OVER (ORDER BY round(temperature_std, 6) NULLS LAST, ville) AS INT) AS rank
FROM unified_daily
GROUP BY ville
