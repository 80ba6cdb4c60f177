-- The last accepted response of each city and run day.
-- uses: stream_response_ingest
SELECT * EXCLUDE (response_id)
FROM stream_response_ingest
QUALIFY row_number() OVER (PARTITION BY ville, date_donnees ORDER BY date_extraction DESC, response_id DESC) = 1
