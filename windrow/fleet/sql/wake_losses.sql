-- Every pair of turbines measured against each other, and every waked reading against the free ones.
WITH pairs AS (
    SELECT a.turbine_id, b.turbine_id AS upwind_turbine_id,
           b.east_m::DOUBLE - a.east_m AS east, b.north_m::DOUBLE - a.north_m AS north
    FROM turbines AS a, turbines AS b
),
upwind AS (
    SELECT turbine_id, upwind_turbine_id,
           (floor((round(degrees(atan2(east, north)), 9) + 375) / 30) % 12 * 30)::INT AS sector_degrees
    FROM pairs
    WHERE east * east + north * north BETWEEN 1 AND 1e6
    QUALIFY row_number() OVER (PARTITION BY turbine_id, sector_degrees
                               ORDER BY east * east + north * north, upwind_turbine_id) = 1
),
readings AS (
    SELECT r.*, rated_power_mw, (floor((wind_direction + 15) / 30) % 12 * 30)::INT AS sector_degrees
    FROM {{ registered_readings readings_with_limits=readings_with_model_limits }} AS r
    JOIN turbine_models USING (model_id)
    WHERE site_id IS NOT NULL AND wind_direction IS NOT NULL AND power_output > 0
      AND isfinite(rated_power_mw) AND rated_power_mw > 0
      AND turbine_id IN (SELECT turbine_id FROM turbines WHERE east_m IS NOT NULL AND north_m IS NOT NULL)
),
judged AS (
    SELECT r.*, upwind_turbine_id,
           rated_power_mw * avg(if(upwind_turbine_id IS NULL, power_output / rated_power_mw, NULL))
               OVER (PARTITION BY site_id, "timestamp") AS expected
    FROM readings AS r
    LEFT JOIN upwind AS u ON u.turbine_id = r.turbine_id AND u.sector_degrees = r.sector_degrees
)
SELECT turbine_id, sector_degrees, upwind_turbine_id, count(*) AS waked_hours,
       count(expected) AS compared_hours, sum(power_output) FILTER (expected IS NOT NULL) AS actual_mwh,
       sum(expected) AS expected_mwh, round(1 - actual_mwh / expected_mwh, 9) AS deficit
FROM judged
WHERE upwind_turbine_id IS NOT NULL
GROUP BY 1, 2, 3
