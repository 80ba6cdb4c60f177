-- Cities by the slope of daily temperature on the year, to three decimals with ties to even.
-- uses: unified_daily
SELECT ville, count(temperature) AS n_days,
       if(count(DISTINCT year(date)) FILTER (temperature IS NOT NULL) > 1,
          round_even(round(regr_slope(temperature, year(date)) * 1000, 7), 0) / 1000 + 0, NULL) AS trend,
       CAST(row_number() OVER (ORDER BY trend DESC NULLS LAST, ville) AS INT) AS rank
FROM unified_daily
GROUP BY ville
