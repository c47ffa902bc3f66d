-- The fleet, date by date.
SELECT measurement_date, count(*) AS turbine_count,
       count(*) FILTER (records_observed > 0) AS reporting_turbines,
       avg(data_completeness_ratio) AS completeness_ratio,
       max(fleet_avg_power_output_mw) AS fleet_avg_power_output_mw,
       max(fleet_stddev_power_output_mw) AS fleet_stddev_power_output_mw,
       count(*) FILTER (anomaly_direction = 'HIGH') AS high_count,
       count(*) FILTER (anomaly_direction = 'LOW') AS low_count,
       count(*) FILTER (NOT is_anomaly) AS normal_count
FROM {{ daily_anomaly_scores }}
GROUP BY measurement_date
