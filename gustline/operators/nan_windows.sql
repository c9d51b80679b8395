-- Window groups holding a NaN temperature or wind speed.
SELECT * FROM (
    SELECT make_timestamp(w) + INTERVAL 7 HOUR AS window_start, city, province,
           count(*) FILTER (WHERE isnan(temperature)) AS n_nan_temp,
           count(*) FILTER (WHERE isnan(wind_speed)) AS n_nan_wind, count(*) AS n_readings
    FROM (SELECT *, (epoch_us(event_time) // 15000000) * 15000000 AS w FROM decoded WHERE event_time IS NOT NULL) t
    GROUP BY w, city, province
) g WHERE n_nan_temp > 0 OR n_nan_wind > 0
