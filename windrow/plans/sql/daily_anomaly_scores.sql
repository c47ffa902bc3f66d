-- Each turbine-day against the fleet of its date.
WITH fleet AS (
    SELECT *, avg(avg_power_output_mw) OVER by_date AS centre,
           stddev_samp(avg_power_output_mw) OVER by_date
               * sign(max(avg_power_output_mw) OVER by_date - min(avg_power_output_mw) OVER by_date)
               AS deviation,
           (SELECT threshold FROM {{ run_settings }}) AS threshold
    FROM {{ daily_summary }}
    WINDOW by_date AS (PARTITION BY measurement_date)
)
SELECT measurement_date, * EXCLUDE (measurement_date, centre, deviation, threshold),
       centre AS fleet_avg_power_output_mw, deviation AS fleet_stddev_power_output_mw,
       (avg_power_output_mw - centre) / nullif(deviation, 0) AS anomaly_z_score,
       centre - threshold * deviation AS lower_anomaly_bound_mw,
       centre + threshold * deviation AS upper_anomaly_bound_mw,
       coalesce(abs(anomaly_z_score) > threshold, false) AS is_anomaly,
       CASE WHEN NOT is_anomaly THEN 'NORMAL' WHEN anomaly_z_score > 0 THEN 'HIGH' ELSE 'LOW' END
           AS anomaly_direction
FROM fleet
