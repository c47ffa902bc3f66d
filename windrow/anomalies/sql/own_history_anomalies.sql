-- Each day's fleet ratio joined to those of the fourteen days before.
WITH ratios AS MATERIALIZED (
    SELECT measurement_date, turbine_id,
           avg_power_output_mw / nullif(fleet_avg_power_output_mw, 0) AS ratio
    FROM {{ daily_anomaly_scores }}
)
SELECT today.measurement_date, today.turbine_id, today.ratio AS fleet_ratio,
       count(past.ratio) AS baseline_days, avg(past.ratio) AS baseline_avg,
       if(baseline_days >= 7 AND stddev_samp(past.ratio) >= 1e-6,
          (today.ratio - baseline_avg) / stddev_samp(past.ratio), NULL) AS history_z_score,
       CASE WHEN history_z_score > 2 THEN 'HIGH' WHEN history_z_score < -2 THEN 'LOW'
            ELSE 'NORMAL' END AS anomaly_direction
FROM ratios AS today
LEFT JOIN ratios AS past ON past.turbine_id = today.turbine_id
                        AND today.measurement_date - past.measurement_date BETWEEN 1 AND 14
GROUP BY today.measurement_date, today.turbine_id, today.ratio
