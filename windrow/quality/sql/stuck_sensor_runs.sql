-- Islands of consecutive hours with one value.
WITH measures AS (
    SELECT turbine_id, "timestamp", unnest(['wind_speed', 'wind_direction']) AS measure,
           unnest([wind_speed + 0, wind_direction + 0]) AS x
    FROM {{ hourly_readings }}
),
islands AS (
    SELECT *, epoch("timestamp") / 3600
              - row_number() OVER (PARTITION BY turbine_id, measure, x ORDER BY "timestamp")
                  AS island
    FROM measures
    WHERE x IS NOT NULL
)
SELECT turbine_id, measure, min("timestamp") AS run_start, max("timestamp") AS run_end,
       count(*) AS run_hours, x AS stuck_value
FROM islands
GROUP BY turbine_id, measure, x, island
HAVING count(*) >= 6
