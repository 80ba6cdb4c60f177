-- Each current-weather response once, with its JSON document and the cause of its rejection, if any.
SELECT *,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'transport'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'syntax'
            WHEN list_contains(json_exists(doc, [
                '$.dt', '$.main.temp', '$.main.temp_min', '$.main.temp_max', '$.main.humidity',
                '$.main.pressure', '$.wind.speed', '$.clouds.all', '$.weather[0].description'
            ]), false) THEN 'field'
       END AS cause
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM current_responses)
