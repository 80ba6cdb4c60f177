-- The three-year archive request of each located city.
-- uses: located_cities
SELECT *, DATE '2022-09-01' AS start_date, DATE '2025-08-31' AS end_date,
       'temperature_2m_max,temperature_2m_min,precipitation_sum,rain_sum,snowfall_sum' AS daily,
       'auto' AS timezone, 30 AS timeout_s
FROM located_cities
