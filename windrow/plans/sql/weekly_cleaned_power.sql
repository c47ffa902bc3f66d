-- Hourly power over whole weeks, each week imputed from itself alone.
WITH readings AS MATERIALIZED {{ sanitize_readings }},
slots AS (
    SELECT unnest(range(date_trunc('week', min("timestamp"))::TIMESTAMP,
                        date_trunc('week', max("timestamp"))::TIMESTAMP + INTERVAL 7 DAY,
                        INTERVAL 1 HOUR)) AS "timestamp"
    FROM readings
),
grid AS (
    SELECT "timestamp", turbine_id, "timestamp"::DATE AS measurement_date,
           date_trunc('week', "timestamp") AS monday, power_output AS measured,
           power_output_was_outlier, readings.turbine_id IS NULL AS is_gap_filled
    FROM slots
    CROSS JOIN (SELECT DISTINCT turbine_id FROM readings) AS roster
    LEFT JOIN readings USING ("timestamp", turbine_id)
)
SELECT *,
       coalesce(measured,
                quantile_disc(measured, 0.5) OVER (PARTITION BY turbine_id, measurement_date),
                quantile_disc(measured, 0.5) OVER (PARTITION BY turbine_id, monday),
                quantile_disc(measured, 0.5) OVER (PARTITION BY monday)) AS power_output,
       power_output IS DISTINCT FROM measured AS power_output_was_imputed
FROM grid
