-- The best readings of all deliveries taken together.
SELECT * FROM {{ dedupe_best input_records=records_with_late }}
