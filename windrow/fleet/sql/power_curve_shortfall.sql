-- Measured and promised energy per turbine-day.
SELECT "timestamp"::DATE AS measurement_date, turbine_id, count(*) AS measured_hours,
       sum(power_output) AS actual_mwh, sum(promised_mw) AS expected_mwh,
       if(expected_mwh > 0, actual_mwh / expected_mwh, NULL) AS performance_ratio
FROM {{ promised_power }}
WHERE power_output IS NOT NULL
GROUP BY 1, 2
