-- The first run's verdicts, with three dates taken from a run that includes late deliveries.
SELECT * FROM {{ daily_verdicts }}
WHERE measurement_date NOT BETWEEN DATE '2024-02-24' AND DATE '2024-02-26'
UNION ALL
SELECT * FROM {{ daily_verdicts input_records=records_with_late run_settings=late_days_settings }}
