-- Payloads carried by two or more messages.
SELECT min(msg_offset) AS first_offset, count(*) AS copies,
       timezone('UTC', min(broker_time)) AS first_broker_time, timezone('UTC', max(broker_time)) AS last_broker_time
FROM messages
WHERE payload IS NOT NULL AND octet_length(payload) > 0
GROUP BY payload HAVING count(*) >= 2
