-- Days whose anomaly is more than ten degrees from the median of their country and date.
-- uses: history_days
WITH anomalies AS (
    SELECT ville, date, pays, temperature,
           temperature - avg(temperature) OVER (PARTITION BY ville, month(date)) AS anomaly
    FROM history_days JOIN city_locations USING (ville)
    WHERE temperature IS NOT NULL AND pays IS NOT NULL
)
SELECT *, median(anomaly) OVER country AS country_anomaly, count(*) OVER country AS n_cities
FROM anomalies
WINDOW country AS (PARTITION BY pays, date)
QUALIFY n_cities >= 3 AND abs(anomaly - country_anomaly) > 10
