-- Three metrics per city over the days above 20 degrees of June to August, 2023 to 2025.
-- uses: unified_daily
SELECT ville, metric, count(value) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM (
    SELECT ville, unnest(['temperature', 'precipitation', 'humidite']) AS metric,
           unnest([temperature, precipitation, humidite]) AS value
    FROM unified_daily
    WHERE month(date) BETWEEN 6 AND 8 AND year(date) BETWEEN 2023 AND 2025 AND temperature > 20
)
GROUP BY ALL
