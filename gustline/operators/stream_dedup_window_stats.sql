-- As window_stats_stream, counting only the first delivery of each payload.
WITH firsts AS (
    SELECT first(msg_offset ORDER BY date_trunc('minute', timezone('UTC', broker_time)), msg_offset) AS msg_offset
    FROM messages WHERE payload IS NOT NULL GROUP BY payload
),
d AS (
    SELECT msg_offset, date_trunc('minute', broker_time) AS minute, city, province,
           temperature, wind_speed, event_time,
           (epoch_us(event_time) // 15000000) * 15000000 AS w
    FROM decoded
),
per_minute AS (SELECT minute, max(event_time) AS mx FROM d GROUP BY minute),
numbered AS (
    SELECT minute, row_number() OVER (ORDER BY minute) - 1 AS batch,
           max(mx) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
    FROM per_minute
),
batches AS (SELECT minute, batch, lag(m, 2) OVER (ORDER BY minute) - INTERVAL 30 SECOND AS threshold FROM numbered),
kept AS (
    SELECT d.*, b.batch FROM d JOIN batches b USING (minute)
    WHERE d.event_time IS NOT NULL AND (b.threshold IS NULL OR make_timestamp(d.w + 15000000) > b.threshold)
      AND d.msg_offset IN (SELECT msg_offset FROM firsts)
),
per_batch AS (
    SELECT w, city, province, batch, sum(temperature) AS st, count(temperature) AS ct,
           sum(wind_speed) AS sw, count(wind_speed) AS cw
    FROM kept GROUP BY w, city, province, batch
)
SELECT make_timestamp(w) + INTERVAL 7 HOUR AS window_start,
       make_timestamp(w + 15000000) + INTERVAL 7 HOUR AS window_end, city, province,
       CASE WHEN sum(ct) OVER g > 0 THEN sum(st) OVER g / sum(ct) OVER g END AS avg_temp,
       CASE WHEN sum(cw) OVER g > 0 THEN sum(sw) OVER g / sum(cw) OVER g END AS avg_wind_speed
FROM per_batch
WINDOW g AS (PARTITION BY w, city, province ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
