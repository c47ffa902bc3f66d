-- The default settings of a run.
SELECT 60::DOUBLE AS speed_limit, 5::DOUBLE AS power_limit, 2::DOUBLE AS threshold,
       NULL::DATE AS start_date, NULL::DATE AS end_date
