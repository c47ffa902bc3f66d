-- The best readings, each with the upper limits of its turbine's model or the defaults.
SELECT readings.*, coalesce(speed, 60) AS speed_limit, coalesce(power, 5) AS power_limit
FROM {{ dedupe_best }} AS readings
LEFT JOIN {{ model_limits }} AS limits ON readings.turbine_id = limits.turbine_id
