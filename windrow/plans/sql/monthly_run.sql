-- The daily scores of a run for one month.
SELECT * FROM {{ daily_anomaly_scores run_settings=march_settings }}
