-- The newest revision of each city's day, with its midpoint temperature.
-- uses: history_deliveries
SELECT * EXCLUDE (seq), (temp_max + temp_min) / 2 AS temperature
FROM history_deliveries
QUALIFY row_number() OVER (PARTITION BY ville, date ORDER BY date_import DESC, seq DESC) = 1
