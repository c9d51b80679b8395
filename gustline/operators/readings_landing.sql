-- Timed readings with their UTC event date, as landed.
SELECT msg_offset, broker_time, city, province, temperature, humidity, wind_speed, "timestamp", event_time,
       CAST(event_time AS DATE) AS event_date
FROM decoded WHERE event_time IS NOT NULL
