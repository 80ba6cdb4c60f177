-- Observations per city and local day; a missing offset is the latest earlier one.
WITH observations AS (
    SELECT ville, timestamp_donnees AS moment, timezone, if(isfinite(temperature), temperature, NULL) AS value
    FROM current_readings
    WHERE ville IS NOT NULL AND timestamp_donnees IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ville, timestamp_donnees ORDER BY seq DESC) = 1
), shifted AS (
    SELECT *, coalesce(last_value(timezone IGNORE NULLS) OVER (PARTITION BY ville ORDER BY moment), 0) AS shift
    FROM observations
)
SELECT ville, DATE '1970-01-01' + CAST(floor((moment + shift) / 86400) AS INT) AS local_date,
       count(*) AS n_observations, min(value) AS temperature_min, max(value) AS temperature_max,
       avg(value) AS temperature_mean, arg_max(value, moment) AS temperature_last
FROM shifted
GROUP BY ALL
