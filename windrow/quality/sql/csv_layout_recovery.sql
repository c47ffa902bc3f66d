-- Every line, split and assigned as its file's first line suggests.
WITH lines AS (
    SELECT *, first_value(line) OVER (PARTITION BY file_name ORDER BY line_no) AS first_line
    FROM {{ csv_lines }}
),
resplit AS (
    SELECT * REPLACE (if(
        len(string_split(first_line, ';')) <= len(string_split(first_line, ',')), fields,
        list_transform(regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1),
                       lambda field: regexp_replace(field, '^"(.*)"$', '\1'))) AS fields)
    FROM lines
),
headed AS (
    SELECT *, first_value(list_transform(fields, lambda field: lower(trim(field, ' '))))
                  OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM resplit
),
named AS (
    SELECT *, list_has_all(header, ['timestamp', 'turbine_id']) AS has_header,
           if(has_header, header,
              ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output']) AS layout
    FROM headed
)
SELECT nullif(fields[list_position(layout, 'timestamp')], '') AS "timestamp",
       nullif(fields[list_position(layout, 'turbine_id')], '') AS turbine_id,
       nullif(fields[list_position(layout, 'wind_speed')], '') AS wind_speed,
       nullif(fields[list_position(layout, 'wind_direction')], '') AS wind_direction,
       nullif(fields[list_position(layout, 'power_output')], '') AS power_output,
       file_name AS source_file
FROM named
WHERE NOT (has_header AND line = first_line)
