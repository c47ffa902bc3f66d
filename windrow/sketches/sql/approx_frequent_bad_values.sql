-- Exact counts of the texts that make up a hundredth of a measure's bad values.
WITH measures AS (
    SELECT unnest(['wind_speed', 'wind_direction', 'power_output']) AS measure,
           unnest([raw_wind_speed, raw_wind_direction, raw_power_output]) AS raw_text,
           unnest([wind_speed BETWEEN 0 AND 60, wind_direction >= 0 AND wind_direction < 360,
                   power_output BETWEEN 0 AND 5]) AS is_possible
    FROM {{ standardize_readings }}
)
SELECT measure, raw_text, count(*) AS approx_count,
       (sum(count(*)) OVER (PARTITION BY measure))::BIGINT AS bad_total
FROM measures
WHERE raw_text IS NOT NULL AND is_possible IS NOT TRUE
GROUP BY measure, raw_text
QUALIFY approx_count * 100 >= bad_total
