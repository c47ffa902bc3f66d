-- What each delivered file holds.
WITH records AS (
    SELECT source_file, "timestamp",
           ("timestamp" IS NOT NULL AND turbine_id > 0) IS TRUE AS is_valid
    FROM {{ standardize_readings input_records=csv_ingest }}
)
SELECT file_name, make_timestamp(epoch_us(delivered_at))::DATE AS load_date,
       count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
       min("timestamp") FILTER (is_valid) AS first_reading,
       max("timestamp") FILTER (is_valid) AS last_reading
FROM csv_files LEFT JOIN records ON file_name = source_file
GROUP BY ALL
