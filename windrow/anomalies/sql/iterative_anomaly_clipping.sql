-- Five passes over each date, every one scoring what the earlier ones left.
WITH RECURSIVE passes AS (
    SELECT *, 0 AS pass, NULL::INT AS removed_in_round, 'NORMAL' AS anomaly_direction
    FROM {{ daily_means }}
    UNION ALL
    SELECT measurement_date, turbine_id, power, pass + 1, if(is_out, pass + 1, removed_in_round),
           if(is_out, if(power > centre, 'HIGH', 'LOW'), anomaly_direction)
    FROM (
        SELECT *, avg(power) OVER alike AS centre, stddev_samp(power) OVER alike AS deviation,
               removed_in_round IS NULL AND deviation >= 1e-6
                   AND abs(power - centre) > 2 * deviation AS is_out
        FROM passes
        WHERE pass < 5
        WINDOW alike AS (PARTITION BY measurement_date, removed_in_round)
    )
)
SELECT measurement_date, turbine_id, removed_in_round, anomaly_direction,
       count(*) FILTER (removed_in_round IS NULL) OVER by_date AS core_count,
       avg(power) FILTER (removed_in_round IS NULL) OVER by_date AS core_avg_mw
FROM passes
WHERE pass = 5
WINDOW by_date AS (PARTITION BY measurement_date)
