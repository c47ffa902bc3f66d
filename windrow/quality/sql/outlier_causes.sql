-- Each measure of each best reading, counted by its condition.
WITH measures AS (
    SELECT turbine_id,
           unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
           unnest([raw_wind_speed, raw_wind_direction, raw_power_output]) AS raw_text,
           unnest([wind_speed, wind_direction, power_output]) AS x,
           unnest([wind_speed > 60, wind_direction >= 360, power_output > 5]) AS above
    FROM {{ dedupe_best }}
)
SELECT turbine_id, measure,
       count(*) - count(raw_text) AS missing, count(raw_text) - count(x) AS unreadable,
       count(*) FILTER (NOT isfinite(x)) AS not_finite,
       count(*) FILTER (isfinite(x) AND x < 0) AS too_low,
       count(*) FILTER (isfinite(x) AND above) AS too_high,
       count(*) FILTER (x >= 0 AND NOT above) AS usable
FROM measures
GROUP BY ALL
