-- A session opens at each message that follows 30 minutes of silence or more.
WITH pauses AS (
    SELECT *, (epoch_us(measured_at) - epoch_us(lag(measured_at) OVER in_order)) / 1e6 AS pause
    FROM {{ live_messages }}
    WINDOW in_order AS (PARTITION BY turbine_id ORDER BY measured_at, message_id)
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800)
                  OVER (PARTITION BY turbine_id ORDER BY measured_at, message_id) AS session_no
    FROM pauses
)
SELECT turbine_id, min(measured_at) AS session_start, max(measured_at) AS session_end,
       count(*) AS message_count, max(pause) FILTER (pause >= 1800) AS silence_before_seconds
FROM numbered
GROUP BY turbine_id, session_no
