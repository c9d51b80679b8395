-- One decoded row per message.
SELECT msg_offset, city, province, temperature, humidity, wind_speed, "timestamp", event_time FROM decoded
