-- A fault stop starts a new failure if all earlier ones have ended; an open one has no length.
WITH faults AS (
    SELECT DISTINCT turbine_id, epoch_us(started_at) AS started,
           epoch_us(coalesce(ended_at, started_at)) AS ended
    FROM turbine_stops
    WHERE lower(trim(cause, ' ')) = 'fault' AND coalesce(ended_at > started_at, true)
),
starts AS (
    SELECT DISTINCT turbine_id, started FROM faults AS f
    WHERE NOT EXISTS (FROM faults AS e
                      WHERE e.turbine_id = f.turbine_id AND e.started < f.started AND e.ended >= f.started)
),
failures AS (
    SELECT s.turbine_id, s.started, max(ended) AS ended
    FROM faults AS f ASOF JOIN starts AS s ON f.turbine_id = s.turbine_id AND f.started >= s.started
    GROUP BY ALL
),
observed AS (
    SELECT turbine_id, model_id,
           greatest(log_start, epoch_us(commissioned_on::TIMESTAMP)) AS since,
           least(log_end, epoch_us((retired_on + 1)::TIMESTAMP)) AS until
    FROM turbines, (
        SELECT coalesce(epoch_us(min(started_at)), 0) AS log_start,
               coalesce(epoch_us(max(greatest(started_at, ended_at))), 0) AS log_end
        FROM turbine_stops)
    WHERE model_id IS NOT NULL
)
SELECT model_id, count(DISTINCT o.turbine_id) AS turbine_count,
       (SELECT sum(greatest(until - since, 0)) / 3600e6 FROM observed WHERE model_id = o.model_id)
           AS observed_hours,
       count(started) AS failure_count, count(*) FILTER (ended = started) AS open_failures,
       coalesce(sum(least(ended, until) - started), 0) / 3600e6 AS downtime_hours,
       ((SELECT sum(greatest(until - since, 0)) / 3600e6 FROM observed WHERE model_id = o.model_id)
           - downtime_hours) / nullif(failure_count, 0) AS hours_between_failures,
       avg(nullif(ended - started, 0)) / 3600e6 AS hours_to_repair
FROM observed AS o
LEFT JOIN failures AS f ON f.turbine_id = o.turbine_id AND started BETWEEN since AND until
GROUP BY model_id
