-- Power per model and half metre per second.
SELECT model_id, round(wind_speed * 2) / 2 + 0 AS speed_bin_mps, count(*) AS reading_count,
       count(DISTINCT turbine_id) AS turbine_count, avg(wind_speed) AS avg_wind_speed,
       avg(power_output) AS avg_power_mw, quantile_disc(power_output, 0.5) AS median_power_mw,
       stddev_samp(power_output) AS stddev_power_mw
FROM {{ registered_readings }}
WHERE model_id IS NOT NULL AND wind_speed IS NOT NULL AND power_output IS NOT NULL
GROUP BY ALL
