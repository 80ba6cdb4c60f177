-- The cities' departures from their monthly normals, per country and month.
-- uses: full_months
WITH anomalies AS (
    SELECT *, mean - avg(mean) OVER (PARTITION BY ville, mois) AS anomaly
    FROM full_months
    QUALIFY count(*) OVER (PARTITION BY ville, mois) >= 2
)
SELECT coalesce(pays, 'Inconnu') AS pays, annee, mois, count(*) AS n_cities, avg(anomaly) AS anomaly_mean,
       min(anomaly) AS anomaly_min, max(anomaly) AS anomaly_max
FROM anomalies LEFT JOIN city_locations USING (ville)
GROUP BY ALL
