-- Daily means per province, days from local midnight (UTC+7).
SELECT CAST(event_time + INTERVAL 7 HOUR AS DATE) AS day, province,
       avg(temperature) AS avg_temp, avg(wind_speed) AS avg_wind_speed, count(*) AS n_readings,
       count(DISTINCT city) AS n_cities
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1, 2
