-- The hourly readings of registered turbines, with site and model.
SELECT r.*, site_id, model_id
FROM {{ hourly_readings }} AS r JOIN turbines AS t ON t.turbine_id = r.turbine_id
