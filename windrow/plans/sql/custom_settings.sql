-- A run with its own limits, threshold and end date.
SELECT 30::DOUBLE AS speed_limit, 6::DOUBLE AS power_limit, 1.5::DOUBLE AS threshold,
       NULL::DATE AS start_date, DATE '2024-04-02' AS end_date
