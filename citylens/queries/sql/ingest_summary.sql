-- Responses accepted and cities served per service and run day.
-- uses: current_verdicts, archive_verdicts
SELECT source, CAST(fetched_at AS DATE) AS run_day, count(*) AS n_responses,
       count(*) - count(cause) AS n_accepted, count(cause) AS n_rejected, count(DISTINCT ville) AS n_cities,
       count(DISTINCT ville) FILTER (cause IS NULL) AS n_cities_ok, bool_or(cause IS NULL) AS succeeded
FROM (
    SELECT 'current' AS source, ville, fetched_at, cause FROM current_verdicts
    UNION ALL
    SELECT 'archive', ville, fetched_at, cause FROM archive_verdicts
)
GROUP BY ALL
