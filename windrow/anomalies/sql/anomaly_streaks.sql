-- Islands of consecutive anomalous dates.
WITH islands AS (
    SELECT *, measurement_date - (row_number() OVER (
        PARTITION BY turbine_id, anomaly_direction ORDER BY measurement_date))::INT AS island
    FROM {{ daily_anomalies }}
)
SELECT turbine_id, anomaly_direction, min(measurement_date) AS first_date,
       max(measurement_date) AS last_date, count(*) AS day_count,
       arg_max(anomaly_z_score, abs(anomaly_z_score)) AS peak_z_score,
       sum(24 * (avg_power_output_mw - fleet_avg_power_output_mw)) AS energy_vs_fleet_mwh
FROM islands
GROUP BY turbine_id, anomaly_direction, island
