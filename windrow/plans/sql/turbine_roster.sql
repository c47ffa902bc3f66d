-- Each turbine's rows and time span, and the date span of all.
SELECT turbine_id, count(*) AS valid_rows,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       (min(min("timestamp")) OVER ())::DATE AS grid_start,
       (max(max("timestamp")) OVER ())::DATE AS grid_end
FROM {{ valid_readings }}
GROUP BY turbine_id
