-- Each slot without a speed and its three nearest donors.
WITH slots AS MATERIALIZED {{ hourly_grid }},
offers AS (
    SELECT own_id, "timestamp" AS offered_at, other_id, wind_speed AS offered,
           row_number() OVER (PARTITION BY own_id, "timestamp" ORDER BY squared_distance, other_id)
               AS place
    FROM slots JOIN {{ turbine_neighbours }} AS near ON other_id = turbine_id
    WHERE wind_speed IS NOT NULL
)
SELECT turbine_id, "timestamp", count(other_id) AS donor_count,
       arg_min(other_id, place) AS nearest_donor_id, avg(offered) AS estimated_wind_speed
FROM slots LEFT JOIN offers ON own_id = turbine_id AND offered_at = "timestamp" AND place <= 3
WHERE wind_speed IS NULL
GROUP BY ALL
