-- Runs of at least three days above the city's 90th percentile.
-- uses: history_days
WITH thresholds AS (
    SELECT ville, list(temp_max ORDER BY temp_max)[(9 * count(*) + 9) // 10] AS threshold
    FROM history_days
    WHERE temp_max IS NOT NULL
    GROUP BY ville
), hot AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY ville ORDER BY date) AS INT) AS run
    FROM history_days JOIN thresholds USING (ville)
    WHERE temp_max > threshold
)
SELECT ville, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS n_days, threshold,
       max(temp_max) AS peak
FROM hot
GROUP BY ville, threshold, run
HAVING count(*) >= 3
