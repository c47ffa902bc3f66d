-- The main columns of the daily scores.
SELECT measurement_date, turbine_id, records_observed, power_measurements_imputed,
       power_outliers_cleaned, avg_power_output_mw, fleet_avg_power_output_mw, anomaly_z_score,
       is_anomaly, anomaly_direction
FROM {{ daily_anomaly_scores }}
