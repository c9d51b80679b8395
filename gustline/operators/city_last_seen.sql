-- Latest plausible reading per city and province, smallest offset on ties.
SELECT city, province, max(event_time) AS last_event_time,
       arg_max_null(temperature, {'t': event_time, 'o': -msg_offset}) AS temperature,
       arg_max_null(humidity, {'t': event_time, 'o': -msg_offset}) AS humidity,
       arg_max_null(wind_speed, {'t': event_time, 'o': -msg_offset}) AS wind_speed,
       count(*) AS n_readings
FROM decoded
WHERE event_time IS NOT NULL AND event_time <= broker_time + INTERVAL 1 HOUR
GROUP BY city, province
