-- The three hottest days of each city and year.
-- uses: history_days
SELECT ville, CAST(year(date) AS INT) AS annee,
       CAST(row_number() OVER (PARTITION BY ville, annee ORDER BY temp_max DESC, date) AS INT) AS rank,
       date, temp_max, temp_max - avg(temp_max) OVER (PARTITION BY ville, annee) AS excess
FROM history_days
WHERE temp_max IS NOT NULL
QUALIFY rank <= 3
