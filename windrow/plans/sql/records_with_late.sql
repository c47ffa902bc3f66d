-- The text records, late deliveries included.
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output, source_file
FROM (SELECT * FROM raw_readings UNION ALL BY NAME SELECT * FROM late_readings)
