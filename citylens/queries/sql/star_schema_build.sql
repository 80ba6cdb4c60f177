-- The fact: the unified days under their star keys.
-- uses: unified_daily, dim_city
SELECT ville_id, strftime(date, '%Y%m%d') AS date_id, climat_id,
       unified_daily.* EXCLUDE (ville, date, climat_id)
FROM unified_daily JOIN dim_city USING (ville)
