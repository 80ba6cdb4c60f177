-- The three rankings and the z-scores, side by side.
-- uses: stability_ranking, heat_ranking, warming_trend, climate_profile
SELECT ville, temperature_std, stability_ranking.rank AS stability_rank, heat, heat_ranking.rank AS heat_rank,
       trend, warming_trend.rank AS trend_rank, z_temperature, z_amplitude, z_precipitation
FROM stability_ranking
JOIN heat_ranking USING (ville) JOIN warming_trend USING (ville) JOIN climate_profile USING (ville)
