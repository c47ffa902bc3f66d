-- The best message per turbine and time, and the nearest to each hour beside the logged reading.
WITH best AS (
    SELECT m.*, measured_at::DATE AS measurement_date,
           power_output BETWEEN 0 AND coalesce(limits.power, 5) AS is_possible,
           2 * pi() * (epoch_us(measured_at) % 600000000) / 600e6 AS angle,
           date_trunc('hour', measured_at + INTERVAL 30 MINUTES) AS hour_start,
           abs(epoch_us(measured_at) - epoch_us(hour_start)) AS distance
    FROM {{ live_messages }} AS m LEFT JOIN {{ model_limits }} AS limits USING (turbine_id)
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, measured_at
        ORDER BY list_count([wind_speed, wind_direction, power_output]) DESC, message_id) = 1
),
nearest AS (
    SELECT b.message_id, b.power_output AS live, h.power_output AS logged
    FROM best AS b
    LEFT JOIN {{ hourly_readings readings_with_limits=readings_with_model_limits }} AS h
        ON h.turbine_id = b.turbine_id AND h."timestamp" = hour_start
    WHERE isfinite(b.power_output) AND distance <= 300000000
    QUALIFY row_number() OVER (
        PARTITION BY b.turbine_id, measurement_date, hour_start ORDER BY distance, measured_at) = 1
)
SELECT turbine_id, measurement_date, count(*) AS message_count,
       round(atan2(sum(sin(angle)), sum(cos(angle))) / pi() * 300, 3) AS clock_offset_seconds,
       count(*) FILTER (NOT is_possible) AS impossible_values,
       count(logged) AS compared_hours,
       count(live) FILTER (is_possible AND logged IS NULL) AS live_only_hours,
       avg(live - logged) AS mean_difference_mw, max(abs(live - logged)) AS max_abs_difference_mw,
       quantile_disc(live / logged, 0.5) FILTER (logged > 0) AS live_to_logged_ratio
FROM best LEFT JOIN nearest USING (message_id)
GROUP BY 1, 2
