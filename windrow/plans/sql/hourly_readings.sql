-- The sanitized readings that lie exactly on the hour.
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output
FROM {{ sanitize_readings }}
WHERE "timestamp" = date_trunc('hour', "timestamp")
