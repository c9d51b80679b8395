-- Messages whose event time is unusable, and whether the body was an object.
SELECT msg_offset, broker_time, decodable FROM decoded WHERE event_time IS NULL
