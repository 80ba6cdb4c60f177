-- The fact as CSV can hold it: an empty description is a missing one.
-- uses: star_schema_build
SELECT * REPLACE (nullif(description, '') AS description) FROM star_schema_build
