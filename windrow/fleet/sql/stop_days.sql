-- The part of each stop that falls on each date, in microseconds.
WITH days AS (
    SELECT *, epoch_us(unnest(range(date_trunc('day', make_timestamp(started))::TIMESTAMP,
                                    make_timestamp(ended), INTERVAL 1 DAY))) AS midnight
    FROM {{ closed_stops }}
)
SELECT stop_id, turbine_id, cause, make_timestamp(midnight)::DATE AS measurement_date,
       greatest(started, midnight) AS from_us, least(ended, midnight + 86400000000) AS until_us
FROM days
