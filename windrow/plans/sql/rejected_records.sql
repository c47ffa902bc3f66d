-- Typed records without a usable key, and why.
SELECT *,
       CASE WHEN "timestamp" IS NOT NULL THEN 'invalid turbine_id'
            WHEN turbine_id > 0 THEN 'invalid timestamp'
            ELSE 'invalid timestamp; invalid turbine_id' END AS rejection_reason
FROM {{ standardize_readings }}
WHERE "timestamp" IS NULL OR turbine_id IS NULL OR turbine_id <= 0
