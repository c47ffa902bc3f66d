-- Speeds far from the median of the seven hours around them.
WITH surrounded AS (
    SELECT *, quantile_disc(wind_speed, 0.5) OVER around AS local_median,
           count(*) OVER around AS window_count
    FROM {{ hourly_readings }}
    WHERE wind_speed IS NOT NULL
    WINDOW around AS (PARTITION BY turbine_id ORDER BY "timestamp"
                      RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)
)
SELECT turbine_id, "timestamp", wind_speed, local_median, wind_speed - local_median AS deviation,
       window_count
FROM surrounded
WHERE window_count >= 5 AND abs(deviation) > 8
