-- The grid with nulls filled from the narrowest tier that has a value.
WITH filled AS (
    SELECT *,
           coalesce(wind_speed, day_speed, turbine_speed, fleet_speed) AS speed,
           coalesce(wind_direction, day_direction, turbine_direction, fleet_direction) AS direction,
           coalesce(power_output, day_power, turbine_power, fleet_power) AS power
    FROM {{ slots_with_substitutes }}
)
SELECT "timestamp", measurement_date, turbine_id,
       speed AS wind_speed, direction AS wind_direction, power AS power_output,
       source_file, is_gap_filled,
       speed IS DISTINCT FROM filled.wind_speed AS wind_speed_was_imputed,
       direction IS DISTINCT FROM filled.wind_direction AS wind_direction_was_imputed,
       power IS DISTINCT FROM filled.power_output AS power_output_was_imputed,
       wind_speed_was_outlier IS TRUE AS wind_speed_was_outlier,
       wind_direction_was_outlier IS TRUE AS wind_direction_was_outlier,
       power_output_was_outlier IS TRUE AS power_output_was_outlier
FROM filled
