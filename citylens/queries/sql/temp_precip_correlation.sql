-- Pearson's r of temperature and precipitation, per city and pooled.
-- uses: unified_daily
SELECT ville, count(temperature + precipitation) AS n_pairs,
       nullif(corr(temperature, precipitation), 'NaN') AS r,
       (SELECT nullif(corr(temperature, precipitation), 'NaN') FROM unified_daily) AS r_all
FROM unified_daily
GROUP BY ville
