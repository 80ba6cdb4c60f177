-- Temperature and precipitation per city and season.
-- uses: unified_daily, dim_date
SELECT ville, saison, count(temperature) AS n_days, avg(temperature) AS temperature_mean,
       stddev_samp(temperature) AS temperature_std, avg(precipitation) AS precipitation_mean
FROM unified_daily JOIN dim_date USING (date)
GROUP BY ALL
