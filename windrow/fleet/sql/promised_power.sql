-- Readings with a speed and a maker's curve, between the nearest curve points on either side.
WITH points AS (
    SELECT model_id, p.wind_speed + 0 AS speed, avg(p.power_mw) AS power
    FROM (SELECT model_id, unnest(power_curve) AS p FROM turbine_models)
    WHERE isfinite(p.wind_speed) AND isfinite(p.power_mw)
    GROUP BY ALL
),
readings AS (
    SELECT * REPLACE (wind_speed + 0 AS wind_speed)
    FROM {{ registered_readings }}
    WHERE wind_speed IS NOT NULL
      AND model_id IN (SELECT model_id FROM points GROUP BY model_id HAVING count(*) > 1)
)
SELECT r.*,
       CASE WHEN a.speed IS NULL OR b.speed IS NULL THEN 0
            WHEN a.speed = b.speed THEN a.power
            ELSE a.power + (b.power - a.power) * (wind_speed - a.speed) / (b.speed - a.speed)
       END AS promised_mw
FROM readings AS r
ASOF LEFT JOIN points AS a ON r.model_id = a.model_id AND r.wind_speed >= a.speed
ASOF LEFT JOIN points AS b ON r.model_id = b.model_id AND r.wind_speed <= b.speed
