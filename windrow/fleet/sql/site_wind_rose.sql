-- Every reading tested against all twelve sectors.
WITH tested AS (
    SELECT *, (wind_direction >= centre - 15 AND wind_direction < centre + 15)
              OR wind_direction >= centre + 345 AS inside
    FROM {{ registered_readings }} AS r, range(0, 360, 30) AS sectors(centre)
    WHERE site_id IS NOT NULL AND wind_speed IS NOT NULL AND wind_direction IS NOT NULL
)
SELECT site_id, centre::INT AS sector_degrees, count(*) FILTER (inside) AS reading_count,
       avg(inside::INT) AS share, avg(wind_speed) FILTER (inside) AS avg_wind_speed,
       coalesce(sum(power_output) FILTER (inside), 0) AS energy_mwh
FROM tested
GROUP BY ALL
