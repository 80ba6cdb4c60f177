-- Cities by mean humidity, with their most frequent conditions.
-- uses: snapshots
WITH usual AS (
    SELECT ville, conditions AS usual_conditions
    FROM snapshots
    WHERE conditions <> ''
    GROUP BY ville, conditions
    QUALIFY row_number() OVER (PARTITION BY ville ORDER BY count(*) DESC, conditions) = 1
)
SELECT ville, count(*) AS n_snapshots, avg(humidite) AS humidite_mean, avg(pression) AS pression_mean,
       avg(vent_vitesse) AS vent_vitesse_mean, avg(couverture_nuageuse) AS couverture_nuageuse_mean,
       usual_conditions,
       CAST(row_number() OVER (ORDER BY round(humidite_mean, 6) DESC NULLS LAST, ville) AS INT) AS rank
FROM snapshots LEFT JOIN usual USING (ville)
GROUP BY ville, usual_conditions
