-- Every message in its six windows, averaged per turbine and then per site.
WITH per_turbine AS (
    SELECT site_id, turbine_id,
           time_bucket(INTERVAL 10 MINUTE, measured_at) - INTERVAL 10 MINUTE * back AS window_start,
           count(*) AS messages, avg(power_output) AS power
    FROM {{ live_messages }} AS m JOIN turbines USING (turbine_id), range(6) AS steps(back)
    WHERE site_id IS NOT NULL AND power_output BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT site_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       sum(messages)::BIGINT AS message_count, count(*) AS turbine_count, avg(power) AS avg_power_mw
FROM per_turbine
GROUP BY site_id, window_start
