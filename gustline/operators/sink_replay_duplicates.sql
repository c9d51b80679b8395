-- Sink rows present two or more times.
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end,
       city, province, avg_temp, avg_wind_speed, count(*) AS copies
FROM weather_stats
GROUP BY ALL HAVING count(*) >= 2
