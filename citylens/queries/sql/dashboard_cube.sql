-- Indicators for all combinations of country, year, month and category.
-- uses: unified_daily, dim_city, dim_date
SELECT pays, annee, mois, climat_id, count(*) AS n_days, count(DISTINCT ville) AS n_cities,
       avg(temperature) AS temperature_mean, count(*) FILTER (precipitation > 0) AS rainy_days
FROM unified_daily JOIN dim_city USING (ville) JOIN dim_date USING (date)
GROUP BY CUBE (pays, annee, mois, climat_id)
HAVING count(*) > 0
