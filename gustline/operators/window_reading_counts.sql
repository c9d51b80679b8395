-- Readings and non-null measures per 15-second window group.
SELECT make_timestamp(w) + INTERVAL 7 HOUR AS window_start, city, province,
       count(*) AS n_readings, count(temperature) AS n_temp, count(wind_speed) AS n_wind
FROM (SELECT *, (epoch_us(event_time) // 15000000) * 15000000 AS w FROM decoded WHERE event_time IS NOT NULL) t
GROUP BY w, city, province
