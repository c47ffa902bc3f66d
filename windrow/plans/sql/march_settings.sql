-- A run for March 2024.
SELECT 60::DOUBLE AS speed_limit, 5::DOUBLE AS power_limit, 2::DOUBLE AS threshold,
       DATE '2024-03-01' AS start_date, DATE '2024-03-31' AS end_date
