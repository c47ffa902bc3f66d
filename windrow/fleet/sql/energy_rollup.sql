-- Every hour counted once at each of the three levels.
WITH hours AS (
    SELECT c.*, date_trunc('month', measurement_date)::DATE AS month_start,
           unnest(['site', 'region', 'fleet']) AS level,
           unnest([t.site_id::VARCHAR, grid_region, 'all']) AS name
    FROM {{ cleaned_measurements }} AS c
    LEFT JOIN turbines AS t ON t.turbine_id = c.turbine_id
    LEFT JOIN sites AS s ON s.site_id = t.site_id
)
SELECT month_start, level, coalesce(name, 'unknown') AS member,
       count(DISTINCT turbine_id) AS turbine_count, count(*) AS slot_count,
       coalesce(sum(power_output), 0) AS energy_mwh,
       coalesce(sum(power_output) FILTER (power_output_was_imputed), 0) AS imputed_energy_mwh
FROM hours
GROUP BY ALL
