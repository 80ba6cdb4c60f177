-- The rows and status of each table that consumers ask for.
-- uses: unified_daily
SELECT *, CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (
    SELECT unnest(['dim_ville', 'dim_temps', 'dim_climat', 'fact_weather', 'fact_current', 'fact_historical'])
               AS table_name,
           unnest([count(DISTINCT ville), count(DISTINCT date), 5, count(*), NULL, NULL]) AS n_rows
    FROM unified_daily
)
