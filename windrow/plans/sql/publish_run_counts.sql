-- Rows and dates of each published table.
SELECT 'cleaned_measurements' AS table_name, count(*) AS row_count,
       count(DISTINCT measurement_date) AS date_partitions
FROM {{ grid_slots }}
UNION ALL
SELECT 'turbine_daily_summary', count(*), count(DISTINCT measurement_date) FROM {{ daily_summary }}
UNION ALL
SELECT 'turbine_daily_anomalies', count(*), count(DISTINCT measurement_date)
FROM {{ daily_anomalies }}
UNION ALL
SELECT 'rejected_records', count(*), 0 FROM {{ rejected_records }}
