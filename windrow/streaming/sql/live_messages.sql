-- Each live message with a measuring time, once, with its times in UTC. The measures take a detour
-- through text: Parquet statistics leave NaN out, which makes DuckDB skip range checks.
SELECT DISTINCT message_id, turbine_id,
       make_timestamp(epoch_us(measured_at)) AS measured_at,
       make_timestamp(epoch_us(received_at)) AS received_at,
       wind_speed::VARCHAR::DOUBLE AS wind_speed,
       wind_direction::VARCHAR::DOUBLE AS wind_direction,
       power_output::VARCHAR::DOUBLE AS power_output
FROM live_readings
WHERE measured_at IS NOT NULL
