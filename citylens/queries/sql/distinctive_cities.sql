-- Cities by the length of their z-scored profile, with their strongest trait.
-- uses: climate_profile_long
SELECT ville, sqrt(sum(zscore * zscore)) AS distance,
       first(metric ORDER BY round(abs(zscore), 6) DESC, axis) AS trait,
       first(zscore ORDER BY round(abs(zscore), 6) DESC, axis) AS trait_zscore,
       CAST(row_number() OVER (ORDER BY round(distance, 6) DESC, ville) AS INT) AS rank
FROM climate_profile_long
GROUP BY ville
HAVING count(zscore) = 3
