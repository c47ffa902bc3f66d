-- The ten-minute grid, imputed like the hourly one.
SELECT turbine_id, "timestamp" AS measured_at,
       * EXCLUDE (turbine_id, "timestamp", measurement_date, source_file)
FROM {{ cleaned_measurements grid_slots=ten_minute_slots }}
