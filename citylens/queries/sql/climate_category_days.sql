-- Each city's days per climate category, with the category's labels.
-- uses: unified_daily
WITH categories (climat_id, type, plage_temp, description) AS (
    VALUES (1, 'Tropical', '25-35°C', 'Chaud et humide'),
           (2, 'Sec', '20-40°C', 'Chaud et sec'),
           (3, 'Tempéré', '10-25°C', 'Doux'),
           (4, 'Continental', '-10-30°C', 'Variations saisonnières'),
           (5, 'Polaire', '-40-10°C', 'Froid')
)
SELECT ville, categories.*, n_days, n_days / sum(n_days) OVER (PARTITION BY ville) AS share,
       row_number() OVER (PARTITION BY ville ORDER BY n_days DESC, climat_id) = 1 AS dominant
FROM (SELECT ville, climat_id, count(*) AS n_days FROM unified_daily GROUP BY ALL)
JOIN categories USING (climat_id)
