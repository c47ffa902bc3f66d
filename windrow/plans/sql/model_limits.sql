-- The limits of each registered turbine's model, null where they are unusable.
SELECT turbine_id,
       if(isfinite(max_wind_speed_mps) AND max_wind_speed_mps > 0, max_wind_speed_mps, NULL)
           AS speed,
       if(isfinite(rated_power_mw) AND rated_power_mw > 0, rated_power_mw, NULL) AS power
FROM turbines JOIN turbine_models USING (model_id)
