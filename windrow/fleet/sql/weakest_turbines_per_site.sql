-- The three lowest weekly capacity factors per site.
WITH weeks AS (
    SELECT site_id, date_trunc('week', "timestamp")::DATE AS week_start, turbine_id,
           count(power_output) AS measured_hours,
           avg(power_output / rated_power_mw) AS capacity_factor
    FROM {{ registered_readings }} AS r JOIN turbine_models USING (model_id)
    WHERE site_id IS NOT NULL AND isfinite(rated_power_mw) AND rated_power_mw > 0
    GROUP BY ALL
    HAVING measured_hours >= 84
)
SELECT site_id, week_start,
       (row_number() OVER (PARTITION BY site_id, week_start
                           ORDER BY round(capacity_factor, 9), turbine_id))::INT AS place,
       turbine_id, measured_hours, capacity_factor
FROM weeks
QUALIFY place <= 3
