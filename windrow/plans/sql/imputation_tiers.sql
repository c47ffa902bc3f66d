-- The substitutes of each turbine-day.
SELECT measurement_date, turbine_id, day_speed, day_direction, day_power,
       turbine_speed, turbine_direction, turbine_power, fleet_speed, fleet_direction, fleet_power
FROM {{ slots_with_substitutes }}
WHERE hour("timestamp") = 0
