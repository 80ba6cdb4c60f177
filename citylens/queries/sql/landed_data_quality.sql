-- Faults of the raw rows per source and run day.
WITH landed AS (
    SELECT source, run_day, ville, date,
           if(isfinite(temp_max), temp_max, NULL) AS high, if(isfinite(temp_min), temp_min, NULL) AS low,
           if(isfinite(precipitation), precipitation, NULL) AS fall,
           ville IS NOT NULL AND date IS NOT NULL AS keyed
    FROM (
        SELECT 'current' AS source, date_donnees AS run_day, date_donnees AS date, * FROM current_readings
        UNION ALL BY NAME
        SELECT 'historical' AS source, CAST(date_import AS DATE) AS run_day, * FROM history_rows
    )
)
SELECT source, run_day, count(*) AS n_rows, count(*) FILTER (NOT keyed) AS n_no_key,
       count(*) FILTER (keyed) - count(DISTINCT (ville, date)) FILTER (keyed) AS n_repeated,
       count(*) FILTER (high IS NULL OR low IS NULL OR fall IS NULL) AS n_incomplete,
       count(*) FILTER (low > high) AS n_inverted,
       count(*) FILTER (high < -90 OR high > 60 OR low < -90 OR low > 60 OR fall < 0) AS n_implausible
FROM landed
GROUP BY ALL
