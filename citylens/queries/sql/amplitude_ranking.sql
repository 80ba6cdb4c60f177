-- Cities by their mean daily range, with the swing between calendar months.
-- uses: unified_daily
SELECT ville, count(temp_max - temp_min) AS n_days, avg(temp_max - temp_min) AS amplitude_mean,
       max(month_mean) - min(month_mean) AS seasonal_range,
       CAST(row_number() OVER (ORDER BY round(amplitude_mean, 6) DESC NULLS LAST, ville) AS INT) AS rank
FROM (SELECT *, avg(temperature) OVER (PARTITION BY ville, month(date)) AS month_mean FROM unified_daily)
GROUP BY ville
