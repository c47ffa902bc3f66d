-- Once caught up, the stream holds what a batch run gives.
SELECT * FROM {{ sanitize_readings }}
