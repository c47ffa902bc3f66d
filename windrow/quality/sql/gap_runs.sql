-- Empty slots, grouped by the number of filled slots before them.
WITH slots AS (
    SELECT *, count(*) FILTER (NOT is_gap_filled)
                  OVER (PARTITION BY turbine_id ORDER BY "timestamp") AS filled_so_far,
           "timestamp" = min("timestamp") OVER () AS is_first,
           "timestamp" = max("timestamp") OVER () AS is_last
    FROM {{ hourly_grid }}
)
SELECT turbine_id, min("timestamp") AS gap_start, max("timestamp") + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours, bool_or(is_first) AS at_start, bool_or(is_last) AS at_end
FROM slots
WHERE is_gap_filled
GROUP BY turbine_id, filled_so_far
