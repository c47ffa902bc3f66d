-- A run for the three dates that are redone after late deliveries.
SELECT 60::DOUBLE AS speed_limit, 5::DOUBLE AS power_limit, 2::DOUBLE AS threshold,
       DATE '2024-02-24' AS start_date, DATE '2024-02-26' AS end_date
