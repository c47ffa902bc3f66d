-- Reporting and registered turbines side by side.
WITH counted AS (
    SELECT coalesce(t.turbine_id, r.turbine_id) AS turbine_id, t.turbine_id IS NOT NULL AS listed,
           count("timestamp") AS reading_count,
           count(*) FILTER ("timestamp"::DATE < commissioned_on OR "timestamp"::DATE > retired_on)
               AS out_of_service_readings,
           max("timestamp") AS last_seen
    FROM {{ dedupe_best }} AS r FULL JOIN turbines AS t ON t.turbine_id = r.turbine_id
    GROUP BY 1, 2
)
SELECT turbine_id,
       CASE WHEN NOT listed THEN 'UNREGISTERED' WHEN reading_count = 0 THEN 'SILENT'
            WHEN out_of_service_readings > 0 THEN 'OUT_OF_SERVICE' ELSE 'OK' END AS status,
       reading_count, out_of_service_readings, last_seen
FROM counted
