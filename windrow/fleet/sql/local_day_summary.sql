-- Hours grouped by their date in the site's zone. DuckDB's zone list stands in for IANA's.
WITH hours AS (
    SELECT c.*, if(s.time_zone IN (SELECT name FROM pg_timezone_names()), s.time_zone, 'UTC') AS tz
    FROM {{ cleaned_measurements }} AS c
    LEFT JOIN turbines AS t ON t.turbine_id = c.turbine_id
    LEFT JOIN sites AS s ON s.site_id = t.site_id
)
SELECT turbine_id, timezone(tz, timezone('UTC', "timestamp"))::DATE AS local_date, tz AS time_zone,
       count(*) AS slot_count, count(*) FILTER (NOT is_gap_filled) AS records_observed,
       sum(power_output) AS energy_mwh, avg(power_output) AS avg_power_output_mw
FROM hours
GROUP BY ALL
