-- Every record, typed, beside its trimmed text.
WITH trimmed AS (
    SELECT nullif(trim("timestamp", ' '), '') AS raw_timestamp,
           nullif(trim(turbine_id, ' '), '') AS raw_turbine_id,
           nullif(trim(wind_speed, ' '), '') AS raw_wind_speed,
           nullif(trim(wind_direction, ' '), '') AS raw_wind_direction,
           nullif(trim(power_output, ' '), '') AS raw_power_output,
           source_file
    FROM {{ input_records }}
),
bare AS (
    SELECT *, list_transform([raw_wind_speed, raw_wind_direction, raw_power_output],
        lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS numbers
    FROM trimmed
),
parsed AS (
    SELECT * REPLACE (list_transform(numbers, lambda field: CASE
        WHEN regexp_full_match(field, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?')
            THEN try_cast(rtrim(field, 'dDfF') AS DOUBLE)
        WHEN regexp_full_match(field, '[+-]NaN|(?i:nan)') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(field, '(?i)[+-]?inf(inity)?') THEN try_cast(field AS DOUBLE)
        WHEN regexp_full_match(field, '(?i)[+-]?0x([\da-f]+\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+[df]?')
            THEN if(field[1] = '-', -1, 1)
                * try_cast(replace(regexp_extract(field, '(?i)0x[^p]*'), '.', '') AS UBIGINT)::DOUBLE
                * pow(2, try_cast(regexp_extract(field, '(?i)p([+-]?\d+)', 1) AS INT)
                         - 4 * length(regexp_extract(field, '(?i)\.([^p]*)', 1)))
    END) AS numbers)
    FROM bare
)
SELECT CASE WHEN regexp_full_match(raw_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
            THEN try_cast(raw_timestamp AS TIMESTAMP) END AS "timestamp",
       try_cast(regexp_extract(raw_turbine_id, '^[\x00-\x20\x7F]*([+-]?\d+)[\x00-\x20\x7F]*$', 1)
           AS INT) AS turbine_id,
       numbers[1] AS wind_speed, numbers[2] AS wind_direction, numbers[3] AS power_output,
       * EXCLUDE (numbers)
FROM parsed
