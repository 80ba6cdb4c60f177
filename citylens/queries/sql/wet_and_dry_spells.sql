-- The number of wet and dry spells per city and year, and the earliest longest one.
-- uses: history_days
WITH kinds AS (
    SELECT ville, date, CAST(year(date) AS INT) AS annee, if(precipitation > 0, 'wet', 'dry') AS kind,
           date - CAST(row_number() OVER (PARTITION BY ville, kind ORDER BY date) AS INT) AS run
    FROM history_days
    WHERE precipitation IS NOT NULL
), spells AS (
    SELECT ville, annee, kind, run, min(date) AS start_date, CAST(count(*) AS INT) AS n_days
    FROM kinds
    GROUP BY ALL
)
SELECT ville, annee, kind, count(*) AS n_spells, max(n_days) AS longest_days,
       first(start_date ORDER BY n_days DESC, start_date) AS longest_start
FROM spells
GROUP BY ALL
