-- Daily mean temperature per one-degree cell from readings placed on one station.
SELECT CAST(event_time + INTERVAL 7 HOUR AS DATE) AS day, CAST(floor(lat) AS INTEGER) AS lat_cell,
       CAST(floor(lng) AS INTEGER) AS lng_cell, avg(temperature) AS avg_temp, count(*) AS n_readings
FROM @enriched_readings@ e
WHERE n_matches = 1
GROUP BY 1, 2, 3
