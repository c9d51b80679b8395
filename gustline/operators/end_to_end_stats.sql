-- Window statistics of the readings the producer publishes, timed by send time.
SELECT make_timestamp(w * 1000000) + INTERVAL 7 HOUR AS window_start,
       make_timestamp((w + 15) * 1000000) + INTERVAL 7 HOUR AS window_end,
       city, province, avg(temperature) AS avg_temp, avg(wind_speed) AS avg_wind_speed
FROM (SELECT *, ("timestamp" // 15) * 15 AS w FROM @built_readings@ b) t
GROUP BY w, city, province
