-- The last message of each turbine, and the last usable value of each measure.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY measured_at, message_id) AS n,
           if(wind_speed BETWEEN 0 AND 60, n, NULL) AS speed_n,
           if(wind_direction >= 0 AND wind_direction < 360, n, NULL) AS direction_n,
           if(power_output BETWEEN 0 AND 5, n, NULL) AS power_n
    FROM {{ live_messages }}
)
SELECT turbine_id, arg_max(message_id, n) AS last_message_id, max(measured_at) AS last_measured_at,
       arg_max(wind_speed, speed_n) AS wind_speed,
       arg_max(wind_direction, direction_n) AS wind_direction,
       arg_max(power_output, power_n) AS power_output,
       arg_max(measured_at, speed_n) AS wind_speed_at,
       arg_max(measured_at, direction_n) AS wind_direction_at,
       arg_max(measured_at, power_n) AS power_output_at
FROM numbered
GROUP BY turbine_id
