-- 15-second window means per city and province, bounds as wall clock at UTC+7.
SELECT make_timestamp(w) + INTERVAL 7 HOUR AS window_start,
       make_timestamp(w + 15000000) + INTERVAL 7 HOUR AS window_end,
       city, province, avg(temperature) AS avg_temp, avg(wind_speed) AS avg_wind_speed
FROM (SELECT *, (epoch_us(event_time) // 15000000) * 15000000 AS w FROM decoded WHERE event_time IS NOT NULL) t
GROUP BY w, city, province
