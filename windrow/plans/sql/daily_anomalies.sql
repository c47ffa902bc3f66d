-- The anomalous turbine-days.
SELECT * FROM {{ daily_anomaly_scores }} WHERE is_anomaly
