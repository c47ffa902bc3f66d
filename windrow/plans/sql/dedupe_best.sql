-- The best valid row per turbine and time. The digest needs numbers printed as the JVM does.
WITH printed AS (
    SELECT *, list_transform([wind_speed, wind_direction, power_output], lambda x: CASE
        WHEN x IS NULL THEN '<null>'
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
        WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
        ELSE regexp_replace(
            list_filter(list_transform(range(1, 17), lambda n: printf('%.' || n || 'e', x)),
                        lambda spelling: spelling::DOUBLE = x)[1],
            'e\+?(-?)0*(\d)', 'E\1\2')
    END) AS numbers
    FROM {{ valid_readings }}
)
SELECT * EXCLUDE (numbers)
FROM printed
QUALIFY row_number() OVER (
    PARTITION BY turbine_id, "timestamp"
    ORDER BY list_count([wind_speed, wind_direction, power_output]) DESC, source_file,
             sha256(array_to_string(numbers, '|') || '|' || source_file),
             raw_wind_speed NULLS FIRST, raw_wind_direction NULLS FIRST,
             raw_power_output NULLS FIRST
) = 1
