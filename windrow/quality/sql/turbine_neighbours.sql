-- All pairs of different turbines at most 1000 metres apart, by brute force.
SELECT a.turbine_id AS own_id, b.turbine_id AS other_id,
       (a.east_m::DOUBLE - b.east_m) ^ 2 + (a.north_m::DOUBLE - b.north_m) ^ 2 AS squared_distance
FROM turbines AS a, turbines AS b
WHERE own_id <> other_id AND squared_distance <= 1000 ^ 2
