-- The grid before imputation.
SELECT "timestamp", measurement_date, turbine_id, wind_speed, wind_direction, power_output,
       source_file, is_gap_filled
FROM {{ grid_slots }}
