-- The days whose highest or lowest reading breaks the city's record for the month.
-- uses: history_days
WITH records AS (
    SELECT ville, month(date) AS mois, max(temp_max) AS high, min(temp_min) AS low
    FROM history_days
    WHERE date < DATE '2025-06-01'
    GROUP BY ALL
), extremes AS (
    SELECT ville, date_donnees, month(date_donnees) AS mois, max(temperature) AS highest,
           min(temperature) AS lowest
    FROM current_readings
    WHERE isfinite(temperature)
    GROUP BY ALL
)
SELECT ville, date_donnees, 'high' AS kind, highest AS temperature, high AS previous_record
FROM extremes JOIN records USING (ville, mois)
WHERE highest > high
UNION ALL
SELECT ville, date_donnees, 'low', lowest, low
FROM extremes JOIN records USING (ville, mois)
WHERE lowest < low
