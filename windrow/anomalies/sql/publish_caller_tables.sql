-- The non-null values of every column of the four row sets, turned into one row per column.
WITH scores AS MATERIALIZED (
    SELECT *, if(peer_z_score IS NULL, NULL, anomaly_direction IN ('HIGH', 'LOW')) AS is_anomaly
    FROM {{ site_peer_anomalies }}
),
counts AS (
    SELECT 'cleaned_measurements' AS table_name, count(*) AS row_count,
           count(COLUMNS(['timestamp', 'measurement_date', 'turbine_id', 'power_output']))
    FROM {{ cleaned_measurements }}
    UNION ALL BY NAME
    SELECT 'turbine_daily_summary' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM scores
    UNION ALL BY NAME
    SELECT 'turbine_daily_anomalies' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM scores WHERE is_anomaly
    UNION ALL BY NAME
    SELECT 'rejected_records' AS table_name, count(*) AS row_count,
           count(COLUMNS(['raw_timestamp', 'rejection_reason']))
    FROM {{ rejected_records }}
)
SELECT table_name, column_name, column_name = 'measurement_date' AS is_partition, row_count,
       non_null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE non_null_count)
