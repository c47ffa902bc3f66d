-- Slots counted by the first of their own value and the three tiers that is not null.
WITH offers AS (
    SELECT measurement_date,
           unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
           unnest([[wind_speed, day_speed, turbine_speed, fleet_speed],
                   [wind_direction, day_direction, turbine_direction, fleet_direction],
                   [power_output, day_power, turbine_power, fleet_power]]) AS offered
    FROM {{ slots_with_substitutes }}
)
SELECT measurement_date, measure,
       count(*) FILTER (tier = 1) AS observed, count(*) FILTER (tier = 2) AS from_day,
       count(*) FILTER (tier = 3) AS from_turbine, count(*) FILTER (tier = 4) AS from_fleet,
       count(*) FILTER (tier IS NULL) AS unfilled
FROM (SELECT *, list_position(list_transform(offered, lambda x: x IS NOT NULL), true) AS tier
      FROM offers)
GROUP BY ALL
