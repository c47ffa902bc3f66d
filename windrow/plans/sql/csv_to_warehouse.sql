-- The daily scores of the delivered files.
SELECT * FROM {{ daily_anomaly_scores input_records=csv_ingest }}
