-- The cleaned series under each model's limits.
SELECT cleaned.*, coalesce(speed, 60) AS speed_limit_mps, coalesce(power, 5) AS power_limit_mw
FROM {{ cleaned_measurements readings_with_limits=readings_with_model_limits }} AS cleaned
LEFT JOIN {{ model_limits }} AS limits ON cleaned.turbine_id = limits.turbine_id
