-- Every line after a file's first, with its fields taken by position.
SELECT nullif(fields[1], '') AS "timestamp", nullif(fields[2], '') AS turbine_id,
       nullif(fields[3], '') AS wind_speed, nullif(fields[4], '') AS wind_direction,
       nullif(fields[5], '') AS power_output, file_name AS source_file
FROM {{ csv_lines }}
WHERE line_no > 1
