-- Each request answered by its city's last logged response.
-- uses: located_cities
WITH requests AS (
    SELECT 'current' AS source, ville FROM city_list
    UNION
    SELECT 'archive', ville FROM located_cities
), answers AS (
    SELECT * FROM (
        SELECT 'current' AS source, * FROM current_responses
        UNION ALL BY NAME
        SELECT 'archive' AS source, * FROM archive_responses
    )
    QUALIFY row_number() OVER (PARTITION BY source, ville ORDER BY response_id DESC) = 1
)
SELECT source, ville,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END
           AS outcome,
       http_status, if(http_status < 400, body, NULL) AS body
FROM requests LEFT JOIN answers USING (source, ville)
