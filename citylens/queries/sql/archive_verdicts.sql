-- Each archive response once, with its six arrays and the cause of its rejection, if any.
WITH documents AS (
    SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM archive_responses
)
SELECT *,
       json_extract(doc, [
           '$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
           '$.daily.precipitation_sum', '$.daily.rain_sum', '$.daily.snowfall_sum'
       ]) AS arrays,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'transport'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'syntax'
            WHEN len([a FOR a IN arrays IF json_type(a) = 'ARRAY']) < 6 THEN 'field'
            WHEN list_unique([json_array_length(a) FOR a IN arrays]) > 1 THEN 'length'
       END AS cause
FROM documents
