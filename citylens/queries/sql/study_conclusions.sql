-- The three leading cities for each question of the study.
-- uses: warming_trend, interannual_stability, stability_ranking, heat_ranking, distinctive_cities
WITH measures (question, ville, value, direction) AS (
    SELECT 'fastest warming', ville, trend, -1 FROM warming_trend
    UNION ALL SELECT 'steadiest years', ville, annual_std, 1 FROM interannual_stability
    UNION ALL SELECT 'most stable', ville, temperature_std, 1 FROM stability_ranking
    UNION ALL SELECT 'warmest', ville, heat, -1 FROM heat_ranking
    UNION ALL SELECT 'widest daily range', ville, amplitude_mean, -1 FROM stability_ranking
    UNION ALL SELECT 'most distinctive', ville, distance, -1 FROM distinctive_cities
)
SELECT question,
       CAST(row_number() OVER (PARTITION BY question ORDER BY direction * round(value, 6), ville) AS INT)
           AS place,
       ville, value
FROM measures
WHERE value IS NOT NULL
QUALIFY place <= 3
