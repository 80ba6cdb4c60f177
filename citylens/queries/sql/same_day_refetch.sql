-- Each request's calls in two fresh runs (attempts 1 and 3) and their retries, and its last usable answer.
-- uses: fetch_recorded_payloads, current_verdicts, archive_verdicts
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY source, ville ORDER BY response_id) AS turn
    FROM (
        SELECT 'current' AS source, ville, response_id, body, cause IS NULL AS usable FROM current_verdicts
        UNION ALL
        SELECT 'archive', ville, response_id, body, cause IS NULL FROM archive_verdicts
    )
), calls AS (
    SELECT source, ville, turn, body, coalesce(usable, false) AS succeeded
    FROM (SELECT source, ville, unnest([1, 2, 3, 4]) AS turn FROM fetch_recorded_payloads)
    LEFT JOIN answers USING (source, ville, turn)
    QUALIFY turn IN (1, 3) OR lag(usable) OVER (PARTITION BY source, ville ORDER BY turn) IS NOT TRUE
)
SELECT source, ville, CAST(count(*) AS INT) AS n_calls, CAST(count(*) FILTER (NOT succeeded) AS INT) AS n_failed,
       CAST(max(turn) FILTER (succeeded) AS INT) AS attempt, arg_max(body, turn) FILTER (succeeded) AS body
FROM calls
GROUP BY source, ville
