-- The transitive closure of the links between gaps. Gaps are numbered in naming order.
WITH RECURSIVE gaps AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY gap_start, turbine_id) AS gap
    FROM {{ gap_runs }}
    WHERE missing_hours >= 3
),
links AS MATERIALIZED (
    SELECT a.gap AS here, b.gap AS there
    FROM gaps AS a
    JOIN {{ turbine_neighbours }} AS near ON own_id = a.turbine_id
    JOIN gaps AS b ON other_id = b.turbine_id
    WHERE a.gap_start < b.gap_end AND b.gap_start < a.gap_end
),
reached(gap, origin) AS (
    SELECT gap, gap FROM gaps
    UNION
    SELECT there, origin FROM reached JOIN links ON here = gap WHERE origin < there
),
members AS (SELECT gap, min(origin) AS incident FROM reached GROUP BY gap)
SELECT turbine_id, gap_start,
       min(gap_start) OVER together AS incident_start,
       arg_min(turbine_id, gap) OVER together AS incident_turbine_id,
       max(gap_end) OVER together AS incident_end,
       count(DISTINCT turbine_id) OVER together AS incident_turbines,
       (sum(missing_hours) OVER together)::BIGINT AS incident_missing_hours
FROM gaps JOIN members USING (gap)
WINDOW together AS (PARTITION BY incident)
