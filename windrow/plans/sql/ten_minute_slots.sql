-- Every turbine of the live feed in every ten-minute slot, with its best, sanitized message.
WITH best AS MATERIALIZED (
    SELECT turbine_id, measured_at AS "timestamp", NULL AS source_file,
           wind_speed NOT BETWEEN 0 AND 60 AS wind_speed_was_outlier,
           wind_direction < 0 OR wind_direction >= 360 AS wind_direction_was_outlier,
           power_output NOT BETWEEN 0 AND 5 AS power_output_was_outlier,
           if(wind_speed_was_outlier, NULL, wind_speed) AS wind_speed,
           if(wind_direction_was_outlier, NULL, wind_direction) AS wind_direction,
           if(power_output_was_outlier, NULL, power_output) AS power_output
    FROM {{ live_messages }} AS m
    WHERE turbine_id > 0
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, measured_at
        ORDER BY list_count([m.wind_speed, m.wind_direction, m.power_output]) DESC, message_id) = 1
),
slots AS (
    SELECT unnest(range(min("timestamp")::DATE::TIMESTAMP, (max("timestamp")::DATE + 1)::TIMESTAMP,
                        INTERVAL 10 MINUTE)) AS "timestamp"
    FROM best
)
SELECT *, slots."timestamp"::DATE AS measurement_date, best.turbine_id IS NULL AS is_gap_filled
FROM slots
CROSS JOIN (SELECT DISTINCT turbine_id FROM best) AS roster
LEFT JOIN best USING ("timestamp", turbine_id)
