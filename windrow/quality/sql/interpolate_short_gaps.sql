-- Each slot without power between its nearest measured slots.
WITH slots AS MATERIALIZED {{ hourly_grid }},
measured AS (SELECT * FROM slots WHERE power_output IS NOT NULL)
SELECT hole.turbine_id, hole."timestamp", a."timestamp" AS previous_at, b."timestamp" AS next_at,
       if(epoch(next_at - previous_at) <= 6 * 3600,
          a.power_output + (b.power_output - a.power_output)
              * epoch(hole."timestamp" - previous_at) / epoch(next_at - previous_at),
          NULL) AS interpolated_power_mw
FROM slots AS hole
ASOF LEFT JOIN measured AS a ON hole.turbine_id = a.turbine_id AND hole."timestamp" > a."timestamp"
ASOF LEFT JOIN measured AS b ON hole.turbine_id = b.turbine_id AND hole."timestamp" < b."timestamp"
WHERE hole.power_output IS NULL
