-- Per reading field: messages giving a value, a null or a NaN.
SELECT field, n_messages, n_null, n_nan, n_messages - n_null - n_nan AS n_value FROM (
    SELECT 'city' AS field, count(*) AS n_messages, count(*) FILTER (WHERE city IS NULL) AS n_null, 0 AS n_nan FROM decoded
    UNION ALL SELECT 'province', count(*), count(*) FILTER (WHERE province IS NULL), 0 FROM decoded
    UNION ALL SELECT 'temperature', count(*), count(*) FILTER (WHERE temperature IS NULL), count(*) FILTER (WHERE isnan(temperature)) FROM decoded
    UNION ALL SELECT 'humidity', count(*), count(*) FILTER (WHERE humidity IS NULL), 0 FROM decoded
    UNION ALL SELECT 'wind_speed', count(*), count(*) FILTER (WHERE wind_speed IS NULL), count(*) FILTER (WHERE isnan(wind_speed)) FROM decoded
    UNION ALL SELECT 'timestamp', count(*), count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FILTER (WHERE isnan("timestamp")) FROM decoded
    UNION ALL SELECT 'event_time', count(*), count(*) FILTER (WHERE event_time IS NULL), 0 FROM decoded
) t
