-- Keys with more than one distinct triple of measures.
WITH versions AS (
    SELECT turbine_id, "timestamp", count(*) AS row_count,
           count(DISTINCT [wind_speed + 0, wind_direction + 0, power_output + 0]) AS version_count,
           count(DISTINCT source_file) AS file_count,
           max(power_output) FILTER (power_output BETWEEN 0 AND 5)
               - min(power_output) FILTER (power_output BETWEEN 0 AND 5) AS power_spread_mw
    FROM {{ valid_readings }}
    GROUP BY ALL
)
SELECT versions.*, source_file AS winning_file
FROM versions JOIN {{ dedupe_best }} AS best USING (turbine_id, "timestamp")
WHERE version_count > 1
