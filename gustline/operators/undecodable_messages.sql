-- Messages whose payload is not one JSON object, with the reason.
SELECT msg_offset, msg_partition, timezone('UTC', broker_time) AS broker_time, payload,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN octet_length(payload) = 0 THEN 'empty_payload' ELSE 'not_json_object' END AS reason
FROM messages
WHERE msg_offset IN (SELECT msg_offset FROM decoded WHERE NOT decodable)
