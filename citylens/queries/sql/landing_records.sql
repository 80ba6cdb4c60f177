-- The records of the readable landing files, as maps from header name to non-empty field.
-- uses: landing_files
SELECT folder, file_name, place, map(header, [nullif(field, '') FOR field IN line]) AS fields
FROM (
    SELECT folder, file_name, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM landing_files
    WHERE status = 'read'
)
WHERE place > 1
