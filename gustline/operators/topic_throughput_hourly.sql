-- Messages, payload bytes and keyed messages per partition and broker hour.
SELECT date_trunc('hour', timezone('UTC', broker_time)) AS hour, msg_partition, count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes, count(msg_key) AS n_keyed
FROM messages GROUP BY 1, 2
