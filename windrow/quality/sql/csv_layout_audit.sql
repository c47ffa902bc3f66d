-- Each file's header and the field counts of its records.
WITH files AS (
    SELECT file_name,
           any_value(list_transform(fields, lambda field: lower(trim(field, ' '))))
               FILTER (line_no = 1) AS header,
           ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'] AS expected,
           count(*) FILTER (line_no > 1) AS record_count,
           count(*) FILTER (line_no > 1 AND len(fields) < 5) AS short_records,
           count(*) FILTER (line_no > 1 AND len(fields) > 5) AS long_records
    FROM csv_files LEFT JOIN {{ csv_lines }} AS lines USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN header IS NULL THEN 'EMPTY'
            WHEN header = expected THEN 'OK'
            WHEN header[1:5] = expected THEN 'EXTRA'
            WHEN len(header) = 5 AND list_has_all(header, expected) THEN 'REORDERED'
            ELSE 'UNKNOWN' END AS header_status,
       record_count, short_records, long_records
FROM files
