-- The observed dates with their calendar fields.
-- uses: unified_daily
SELECT DISTINCT strftime(date, '%Y%m%d') AS date_id, date, CAST(day(date) AS INT) AS jour,
       CAST(month(date) AS INT) AS mois, monthname(date) AS mois_nom, CAST(year(date) AS INT) AS annee,
       ['Hiver', 'Printemps', 'Été', 'Automne'][quarter(date)] AS saison, dayname(date) AS jour_semaine
FROM unified_daily
