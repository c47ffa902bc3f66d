-- Messages with power that lie inside a stop of their turbine.
SELECT DISTINCT stop_id, message_id, turbine_id, make_timestamp(epoch_us(started_at)) AS started_at,
       measured_at, power_output
FROM {{ live_messages }} AS m JOIN turbine_stops AS s USING (turbine_id)
WHERE power_output > 0 AND power_output <= 5
  AND epoch_us(measured_at) >= epoch_us(s.started_at)
  AND (ended_at IS NULL OR epoch_us(measured_at) < epoch_us(ended_at))
