-- The best readings with impossible values nulled; any text that left no value is flagged.
WITH checked AS (
    SELECT * REPLACE (
        if(wind_speed BETWEEN 0 AND speed_limit, wind_speed, NULL) AS wind_speed,
        if(wind_direction >= 0 AND wind_direction < 360, wind_direction, NULL) AS wind_direction,
        if(power_output BETWEEN 0 AND power_limit, power_output, NULL) AS power_output)
    FROM {{ readings_with_limits }}
)
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output, source_file,
       raw_wind_speed IS NOT NULL AND wind_speed IS NULL AS wind_speed_was_outlier,
       raw_wind_direction IS NOT NULL AND wind_direction IS NULL AS wind_direction_was_outlier,
       raw_power_output IS NOT NULL AND power_output IS NULL AS power_output_was_outlier
FROM checked
