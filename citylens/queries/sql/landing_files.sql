-- The files of both landing folders, cut into lines of fields, with their status.
WITH files AS (
    SELECT 'current' AS folder, file_name, content,
           TRY_CAST(regexp_extract(file_name, '^(\d{4}-\d\d-\d\d)_', 1) AS DATE) IS NOT NULL
               AND ends_with(file_name, '.csv') AS wanted
    FROM current_files
    UNION ALL
    SELECT 'historical', file_name, content, ends_with(file_name, '_historical.csv') FROM history_files
)
SELECT folder, file_name,
       [[if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR record IN regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+')] AS lines,
       CASE WHEN NOT wanted THEN 'ignored'
            WHEN NOT regexp_full_match(content || ',', '(?:(?:"(?:[^"]|"")*"|[^",\n]*)(?:,|\r?\n))*')
                OR list_unique([len(line) FOR line IN lines]) <> 1 THEN 'unreadable'
            ELSE 'read' END AS status
FROM files
