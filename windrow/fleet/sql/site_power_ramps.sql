-- Each reading joined to the one an hour earlier; the ten steepest sums per site.
WITH powers AS MATERIALIZED (
    SELECT * FROM {{ registered_readings }} WHERE site_id IS NOT NULL AND power_output IS NOT NULL
),
ramps AS (
    SELECT b.site_id, b."timestamp", count(*) AS paired_turbines,
           sum(a.power_output) AS power_before_mw, sum(b.power_output) AS power_after_mw,
           round(power_after_mw - power_before_mw, 6) AS ramp_mw
    FROM powers AS a
    JOIN powers AS b ON a.turbine_id = b.turbine_id
                    AND a."timestamp" + INTERVAL 1 HOUR = b."timestamp"
    GROUP BY b.site_id, b."timestamp"
)
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id
                           ORDER BY abs(ramp_mw) DESC, "timestamp"))::INT AS place,
       * EXCLUDE (site_id)
FROM ramps
QUALIFY place <= 10
