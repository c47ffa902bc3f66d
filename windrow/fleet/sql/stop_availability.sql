-- Each stop adds the time that the stops before it have not covered.
WITH ordered AS (
    SELECT *, max(until_us) OVER (PARTITION BY turbine_id, measurement_date
                                  ORDER BY from_us, stop_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM {{ stop_days }}
)
SELECT turbine_id, measurement_date, count(*) AS stop_count,
       sum(greatest(until_us - greatest(from_us, covered), 0)) / 1e6 AS stopped_seconds,
       1 - stopped_seconds / 86400 AS availability
FROM ordered
GROUP BY turbine_id, measurement_date
