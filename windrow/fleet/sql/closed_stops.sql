-- Each stop that lasts, once, in microseconds and with a tidy cause.
WITH stops AS (
    SELECT DISTINCT stop_id, turbine_id,
           coalesce(nullif(lower(trim(cause, ' ')), ''), 'unknown') AS cause,
           epoch_us(started_at) AS started,
           epoch_us(coalesce(ended_at, max(greatest(started_at, ended_at)) OVER ())) AS ended
    FROM turbine_stops
)
SELECT * FROM stops WHERE ended > started
