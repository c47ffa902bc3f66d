-- Scores and outlier counts of a run with its own settings.
WITH speed_outliers AS (
    SELECT measurement_date, turbine_id,
           count(*) FILTER (wind_speed_was_outlier) AS wind_speed_outliers
    FROM {{ grid_slots run_settings=custom_settings }}
    GROUP BY ALL
)
SELECT measurement_date, turbine_id, records_observed, wind_speed_outliers, power_outliers_cleaned,
       avg_power_output_mw, anomaly_z_score, lower_anomaly_bound_mw, upper_anomaly_bound_mw,
       is_anomaly, anomaly_direction
FROM {{ daily_anomaly_scores run_settings=custom_settings }} AS scores
JOIN speed_outliers USING (measurement_date, turbine_id)
