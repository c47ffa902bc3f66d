-- The fate of each file's rows.
WITH delivered AS (
    SELECT source_file, count(*) AS total_rows,
           count(*) FILTER ("timestamp" IS NULL OR (turbine_id > 0) IS NOT TRUE) AS rejected_rows,
           count(*) FILTER ("timestamp" IS NULL) AS bad_timestamp_rows,
           count(*) FILTER ((turbine_id > 0) IS NOT TRUE) AS bad_turbine_rows
    FROM {{ standardize_readings }}
    GROUP BY source_file
),
winners AS (
    SELECT source_file, "timestamp" = date_trunc('hour', "timestamp") AS on_hour
    FROM {{ dedupe_best }}
)
SELECT delivered.*, any_value(total_rows - rejected_rows) - count(on_hour) AS duplicate_rows,
       count(*) FILTER (NOT on_hour) AS offgrid_rows, count(*) FILTER (on_hour) AS used_rows
FROM delivered LEFT JOIN winners USING (source_file)
GROUP BY ALL
