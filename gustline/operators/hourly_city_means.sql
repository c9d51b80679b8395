-- Hourly means per city and province, hours as wall clock at UTC+7.
SELECT date_trunc('hour', event_time) + INTERVAL 7 HOUR AS hour_start, city, province,
       avg(temperature) AS avg_temp, avg(wind_speed) AS avg_wind_speed, avg(humidity) AS avg_humidity,
       count(*) AS n_readings
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
