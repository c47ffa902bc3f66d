-- Each whole hour inside a stop, under its earliest stop, with the power that was missed.
WITH hours AS (
    SELECT *, make_timestamp(3600000000
        * unnest(range(ceil(started / 3600e6)::BIGINT, ceil(ended / 3600e6)::BIGINT))) AS hour_start
    FROM {{ closed_stops }}
),
stopped AS (
    SELECT * FROM hours
    QUALIFY row_number() OVER (PARTITION BY turbine_id, hour_start ORDER BY started, stop_id) = 1
)
SELECT s.turbine_id, cause, count(*) AS stopped_hours,
       count(*) - count(h.power_output) AS unknown_power_hours,
       count(promised_mw + h.power_output) AS assessed_hours,
       sum(promised_mw - least(h.power_output, promised_mw)) FILTER (h.power_output IS NOT NULL)
           AS lost_mwh
FROM stopped AS s
LEFT JOIN {{ hourly_readings readings_with_limits=readings_with_model_limits }} AS h
    ON h.turbine_id = s.turbine_id AND h."timestamp" = hour_start
LEFT JOIN {{ promised_power readings_with_limits=readings_with_model_limits }} AS r
    ON r.turbine_id = s.turbine_id AND r."timestamp" = hour_start
GROUP BY ALL
