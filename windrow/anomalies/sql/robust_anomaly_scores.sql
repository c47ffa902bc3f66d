-- Median and median absolute deviation per date.
WITH centred AS (
    SELECT *, quantile_disc(power, 0.5) OVER (PARTITION BY measurement_date) AS centre
    FROM {{ daily_means }}
),
spread AS (
    SELECT *, quantile_disc(abs(power - centre), 0.5) OVER (PARTITION BY measurement_date) AS mad
    FROM centred
)
SELECT measurement_date, turbine_id, power AS avg_power_output_mw, centre AS fleet_median_mw,
       if(mad < 1e-9, 0, mad) AS fleet_mad_mw,
       (power - centre) / (1.4826 * nullif(fleet_mad_mw, 0)) AS robust_z_score,
       CASE WHEN robust_z_score > 2 THEN 'HIGH' WHEN robust_z_score < -2 THEN 'LOW'
            ELSE 'NORMAL' END AS anomaly_direction
FROM spread
