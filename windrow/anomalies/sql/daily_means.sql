-- The turbine-days that have a mean power.
SELECT measurement_date, turbine_id, avg_power_output_mw AS power
FROM {{ daily_summary }}
WHERE avg_power_output_mw IS NOT NULL
