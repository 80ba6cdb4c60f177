-- Silences of more than 36 hours between a city's readings, or since its last one.
SELECT ville, date_extraction AS last_seen,
       lead(date_extraction) OVER (PARTITION BY ville ORDER BY date_extraction) AS resumed_at
FROM (SELECT DISTINCT ville, date_extraction FROM current_readings WHERE ville IS NOT NULL)
QUALIFY coalesce(resumed_at, max(date_extraction) OVER ()) > date_extraction + INTERVAL 36 HOURS
