-- Every cut of every series, by brute force.
WITH series AS MATERIALIZED (
    SELECT turbine_id, measurement_date AS day, anomaly_z_score AS z
    FROM {{ daily_anomaly_scores }}
    WHERE records_observed > 0 AND anomaly_z_score IS NOT NULL
),
best AS (
    SELECT turbine_id, cut.day AS change_date,
           count(*) FILTER (s.day < cut.day) AS days_before,
           count(*) FILTER (s.day >= cut.day) AS days_after,
           avg(s.z) FILTER (s.day < cut.day) AS mean_before,
           avg(s.z) FILTER (s.day >= cut.day) AS mean_after,
           days_before * days_after / count(*) * (mean_before - mean_after) ^ 2 AS gain
    FROM series AS cut JOIN series AS s USING (turbine_id)
    GROUP BY turbine_id, cut.day
    HAVING least(days_before, days_after) >= 5
    QUALIFY max(gain) OVER (PARTITION BY turbine_id) - gain <= 1e-9
)
SELECT * FROM best QUALIFY change_date = min(change_date) OVER (PARTITION BY turbine_id)
