-- Power and completeness per turbine-day.
SELECT min("timestamp") AS window_start, max("timestamp") + INTERVAL 1 HOUR AS window_end,
       measurement_date, turbine_id,
       24::BIGINT AS records_expected,
       count(*) FILTER (NOT is_gap_filled) AS records_observed,
       records_observed / 24 AS data_completeness_ratio,
       count(power_output) AS power_measurements_available,
       count(*) FILTER (power_output_was_imputed) AS power_measurements_imputed,
       count(*) FILTER (power_output_was_outlier) AS power_outliers_cleaned,
       min(power_output) AS min_power_output_mw, max(power_output) AS max_power_output_mw,
       avg(power_output) AS avg_power_output_mw,
       stddev_samp(power_output) AS power_output_stddev_mw
FROM {{ cleaned_measurements }}
GROUP BY measurement_date, turbine_id
