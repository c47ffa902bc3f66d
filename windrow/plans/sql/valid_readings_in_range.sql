-- One week of valid readings.
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output, source_file
FROM {{ valid_readings }}
WHERE "timestamp"::DATE BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
