-- The profiles with one row per city and metric.
-- uses: climate_profile
SELECT ville, unnest([1, 2, 3]) AS axis,
       unnest(['temperature', 'amplitude_thermique', 'precipitation']) AS metric,
       unnest([temperature_mean, amplitude_mean, precipitation_mean]) AS mean_value,
       unnest([z_temperature, z_amplitude, z_precipitation]) AS zscore
FROM climate_profile
