-- The text records that a run starts from.
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output, source_file
FROM raw_readings
