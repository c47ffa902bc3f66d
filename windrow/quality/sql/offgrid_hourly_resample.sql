-- Means per turbine and clock hour.
WITH hours AS (
    SELECT turbine_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS reading_count,
           count(*) FILTER ("timestamp" > date_trunc('hour', "timestamp")) AS offgrid_count,
           avg(wind_speed) AS speed, avg(power_output) AS power,
           avg(sin(radians(wind_direction))) AS east, avg(cos(radians(wind_direction))) AS north
    FROM {{ sanitize_readings }}
    GROUP BY 1, 2
)
SELECT turbine_id, hour_start, reading_count, offgrid_count, speed AS wind_speed,
       if(sqrt(east ^ 2 + north ^ 2) >= 1e-9, (degrees(atan2(east, north)) + 360) % 360, NULL)
           AS wind_direction,
       power AS power_output
FROM hours
