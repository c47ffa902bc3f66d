-- Each power value against the median of the others of its day, pair by pair.
WITH readings AS MATERIALIZED (
    SELECT *, "timestamp"::DATE AS day FROM {{ hourly_readings }} WHERE power_output IS NOT NULL
),
errors AS (
    SELECT turbine_id, abs(quantile_disc(other.power_output, 0.5) - own.power_output) AS miss
    FROM readings AS own JOIN readings AS other USING (turbine_id, day)
    WHERE own."timestamp" <> other."timestamp"
    GROUP BY turbine_id, own."timestamp", own.power_output
)
SELECT turbine_id, count(*) AS tested_count, avg(miss) AS mean_abs_error_mw,
       sqrt(avg(miss ^ 2)) AS rms_error_mw, max(miss) AS max_abs_error_mw
FROM errors
GROUP BY turbine_id
