-- Differences between the verdicts without (a) and with (b) the late deliveries.
SELECT measurement_date, turbine_id,
       CASE WHEN a.turbine_id IS NULL THEN 'ADDED'
            WHEN a.anomaly_direction <> b.anomaly_direction THEN 'VERDICT'
            WHEN a.records_observed <> b.records_observed
              OR abs(a.avg_power_output_mw - b.avg_power_output_mw) > 1e-9
              OR (a.avg_power_output_mw IS NULL) <> (b.avg_power_output_mw IS NULL) THEN 'VALUES'
       END AS change_type,
       a.records_observed AS old_records_observed, b.records_observed AS new_records_observed,
       a.avg_power_output_mw AS old_avg_power_mw, b.avg_power_output_mw AS new_avg_power_mw,
       a.anomaly_direction AS old_direction, b.anomaly_direction AS new_direction
FROM {{ daily_verdicts input_records=records_with_late }} AS b
LEFT JOIN {{ daily_verdicts }} AS a USING (measurement_date, turbine_id)
WHERE change_type IS NOT NULL
