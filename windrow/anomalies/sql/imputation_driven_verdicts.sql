-- The verdicts on measured power alone, where they differ from the published ones.
WITH measured AS (
    SELECT measurement_date, turbine_id, count(power_output) AS measured_hours,
           avg(power_output) AS measured_avg_mw
    FROM {{ hourly_grid }}
    GROUP BY ALL
),
scored AS (
    SELECT *, (measured_avg_mw - avg(measured_avg_mw) OVER by_date)
              / nullif(stddev_samp(measured_avg_mw) OVER by_date, 0) AS measured_z_score
    FROM measured
    WINDOW by_date AS (PARTITION BY measurement_date)
)
SELECT scored.*, anomaly_z_score AS published_z_score,
       CASE WHEN measured_avg_mw IS NULL THEN 'NO_DATA' WHEN measured_z_score > 2 THEN 'HIGH'
            WHEN measured_z_score < -2 THEN 'LOW' ELSE 'NORMAL' END AS measured_direction,
       anomaly_direction AS published_direction
FROM scored JOIN {{ daily_anomaly_scores }} AS published USING (measurement_date, turbine_id)
WHERE measured_direction <> published_direction
  AND (is_anomaly OR measured_direction IN ('HIGH', 'LOW'))
