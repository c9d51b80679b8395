-- Daily lowest and highest temperature per city and province.
SELECT CAST(event_time + INTERVAL 7 HOUR AS DATE) AS day, city, province,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temp,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temp,
       count(*) AS n_readings
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
