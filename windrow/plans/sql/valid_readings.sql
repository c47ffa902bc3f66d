-- Typed records with a usable key.
SELECT * EXCLUDE (raw_timestamp, raw_turbine_id)
FROM {{ standardize_readings }}
WHERE "timestamp" IS NOT NULL AND turbine_id > 0
