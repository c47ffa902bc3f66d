-- Every turbine in every hour of the run, with its sanitized reading if there is one.
WITH readings AS MATERIALIZED {{ sanitize_readings }},
settings AS {{ run_settings }},
seen AS (
    SELECT min("timestamp")::DATE AS first_day, max("timestamp")::DATE AS last_day
    FROM readings, settings
    WHERE coalesce("timestamp"::DATE >= start_date, true)
      AND coalesce("timestamp"::DATE <= end_date, true)
),
slots AS (
    SELECT unnest(range(coalesce(start_date, first_day)::TIMESTAMP,
                        (coalesce(end_date, last_day) + 1)::TIMESTAMP,
                        INTERVAL 1 HOUR)) AS "timestamp"
    FROM seen, settings
)
SELECT *, slots."timestamp"::DATE AS measurement_date, readings.turbine_id IS NULL AS is_gap_filled
FROM slots
CROSS JOIN (SELECT DISTINCT turbine_id FROM readings) AS roster
LEFT JOIN readings USING ("timestamp", turbine_id)
