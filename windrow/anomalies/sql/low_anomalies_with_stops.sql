-- Each LOW day with its longest stop.
SELECT low.measurement_date, low.turbine_id, anomaly_z_score,
       count(stop_id) OVER same_day AS stop_count,
       stop_id AS main_stop_id, (until_us - from_us) / 3600e6 AS main_stop_hours,
       cause AS main_cause
FROM {{ daily_anomalies }} AS low
LEFT JOIN {{ stop_days }} AS s
    ON s.turbine_id = low.turbine_id AND s.measurement_date = low.measurement_date
WHERE anomaly_direction = 'LOW'
WINDOW same_day AS (PARTITION BY low.turbine_id, low.measurement_date)
QUALIFY row_number() OVER (same_day ORDER BY until_us - from_us DESC, stop_id) = 1
