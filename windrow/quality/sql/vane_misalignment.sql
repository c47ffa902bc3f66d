-- Each direction against the mean vector of the rest of its site and hour.
WITH others AS (
    SELECT r.turbine_id, site_id, radians(wind_direction) AS own,
           avg(sin(radians(wind_direction))) OVER rest AS east,
           avg(cos(radians(wind_direction))) OVER rest AS north
    FROM {{ hourly_readings }} AS r JOIN turbines AS t ON t.turbine_id = r.turbine_id
    WHERE site_id IS NOT NULL AND wind_direction IS NOT NULL
    WINDOW rest AS (PARTITION BY site_id, "timestamp"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
),
differences AS (
    SELECT turbine_id, site_id, count(*) AS compared_hours,
           avg(sin(own - atan2(east, north))) AS s, avg(cos(own - atan2(east, north))) AS c
    FROM others
    WHERE sqrt(east ^ 2 + north ^ 2) >= 1e-9
    GROUP BY ALL
)
SELECT turbine_id, site_id, compared_hours,
       if(sqrt(s ^ 2 + c ^ 2) >= 1e-9, degrees(atan2(s, c)), NULL) AS offset_degrees,
       sqrt(s ^ 2 + c ^ 2) AS consistency
FROM differences
