-- The delivered records, each with its file's path below the root of the tree.
SELECT r.* REPLACE (
    strftime(make_timestamp(epoch_us(delivered_at)), '%Y-%m-%d/') || file_name || '/readings.csv'
        AS source_file)
FROM {{ csv_ingest }} AS r JOIN csv_files ON file_name = r.source_file
