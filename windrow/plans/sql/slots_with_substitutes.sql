-- Each slot with the medians and circular means of its day, its turbine and the fleet.
WITH tiers AS (
    SELECT *,
           quantile_disc(wind_speed, 0.5) OVER by_day AS day_speed,
           quantile_disc(power_output, 0.5) OVER by_day AS day_power,
           quantile_disc(wind_speed, 0.5) OVER by_turbine AS turbine_speed,
           quantile_disc(power_output, 0.5) OVER by_turbine AS turbine_power,
           quantile_disc(wind_speed, 0.5) OVER () AS fleet_speed,
           quantile_disc(power_output, 0.5) OVER () AS fleet_power,
           [[avg(east) OVER by_day, avg(north) OVER by_day],
            [avg(east) OVER by_turbine, avg(north) OVER by_turbine],
            [avg(east) OVER (), avg(north) OVER ()]] AS vectors
    FROM (SELECT *, sin(radians(wind_direction)) AS east, cos(radians(wind_direction)) AS north
          FROM {{ grid_slots }})
    WINDOW by_day AS (PARTITION BY turbine_id, measurement_date),
           by_turbine AS (PARTITION BY turbine_id)
)
SELECT *, angles[1] AS day_direction, angles[2] AS turbine_direction, angles[3] AS fleet_direction
FROM (
    SELECT *, list_transform(vectors, lambda v:
        if(sqrt(v[1] ^ 2 + v[2] ^ 2) >= 1e-9, (degrees(atan2(v[1], v[2])) + 360) % 360, NULL)
    ) AS angles
    FROM tiers
)
