-- The records of each delivered file, by outcome.
SELECT source_file, outcome, count(*) AS record_count, count(DISTINCT turbine_id) AS turbine_count
FROM (
    SELECT source_file, 'valid' AS outcome, turbine_id
    FROM {{ valid_readings input_records=csv_ingest }}
    UNION ALL
    SELECT source_file, rejection_reason, turbine_id
    FROM {{ rejected_records input_records=csv_ingest }}
)
GROUP BY ALL
