-- Every score against every threshold.
SELECT threshold,
       count(*) FILTER (anomaly_z_score > threshold) AS high_days,
       count(*) FILTER (anomaly_z_score < -threshold) AS low_days,
       count(DISTINCT turbine_id) FILTER (abs(anomaly_z_score) > threshold) AS flagged_turbines,
       count(DISTINCT measurement_date) FILTER (abs(anomaly_z_score) > threshold) AS flagged_dates,
       count(anomaly_z_score) AS scored_days
FROM (SELECT halves / 2 AS threshold FROM range(2, 9) AS t(halves)) AS thresholds
LEFT JOIN {{ daily_anomaly_scores }} AS scores ON true
GROUP BY threshold
