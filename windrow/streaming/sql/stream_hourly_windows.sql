-- Messages per turbine and hour; figures from those that came within two hours.
SELECT turbine_id, date_trunc('hour', measured_at) AS window_start,
       count(*) FILTER (on_time) AS on_time_count, count(*) FILTER (NOT on_time) AS late_count,
       avg(wind_speed) FILTER (on_time AND wind_speed BETWEEN 0 AND 60) AS avg_wind_speed,
       avg(power_output) FILTER (on_time AND power_output BETWEEN 0 AND 5) AS avg_power_mw,
       max(power_output) FILTER (on_time AND power_output BETWEEN 0 AND 5) AS max_power_mw
FROM (SELECT *, received_at <= measured_at + INTERVAL 2 HOUR AS on_time FROM {{ live_messages }})
GROUP BY ALL
