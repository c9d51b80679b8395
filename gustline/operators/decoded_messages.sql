-- Every topic message decoded leniently into the six reading fields and its
-- event time (DuckDB dialect, over a view named messages).
WITH raw AS (
    SELECT msg_offset, timezone('UTC', broker_time) AS broker_time, payload,
           CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN NULL
                ELSE try(decode(payload)) END AS txt
    FROM messages
),
obj AS (
    SELECT msg_offset, broker_time, payload,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                THEN txt::JSON END AS j
    FROM raw
),
typed AS (
    SELECT msg_offset, broker_time, payload, j,
           json_type(j, '$.city') AS k_city,
           json_type(j, '$.province') AS k_province,
           json_type(j, '$.temperature') AS k_temperature,
           json_type(j, '$.humidity') AS k_humidity,
           json_type(j, '$.wind_speed') AS k_wind_speed,
           json_type(j, '$.timestamp') AS k_timestamp
    FROM obj
),
fields AS (
    SELECT msg_offset, broker_time, payload, j IS NOT NULL AS decodable,
           CASE WHEN k_city IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.city' END AS city,
           CASE WHEN k_province IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN j ->> '$.province' END AS province,
           CASE WHEN k_temperature IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.temperature' AS DOUBLE) END AS temperature,
           CASE WHEN k_humidity IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.humidity' AS INTEGER) END AS humidity,
           CASE WHEN k_wind_speed IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.wind_speed' AS DOUBLE) END AS wind_speed,
           CASE WHEN k_timestamp IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.timestamp' AS DOUBLE) END AS "timestamp"
    FROM typed
)
SELECT msg_offset, broker_time, payload, decodable, city, province, temperature, humidity, wind_speed, "timestamp",
       CASE WHEN isfinite("timestamp") AND abs("timestamp") < 9.223372036854e12
            THEN make_timestamp(CAST(round("timestamp" * 1000000.0) AS BIGINT)) END AS event_time
FROM fields
