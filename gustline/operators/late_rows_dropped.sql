-- Readings the statistics stream discards as late.
WITH d AS (
    SELECT msg_offset, date_trunc('minute', broker_time) AS minute, event_time,
           (epoch_us(event_time) // 15000000) * 15000000 AS w
    FROM decoded
),
per_minute AS (SELECT minute, max(event_time) AS mx FROM d GROUP BY minute),
numbered AS (SELECT minute, max(mx) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM per_minute),
batches AS (SELECT minute, lag(m, 2) OVER (ORDER BY minute) - INTERVAL 30 SECOND AS threshold FROM numbered)
SELECT d.msg_offset, d.minute AS batch_minute, d.event_time, make_timestamp(d.w) AS window_start, b.threshold
FROM d JOIN batches b USING (minute)
WHERE d.event_time IS NOT NULL AND b.threshold IS NOT NULL AND make_timestamp(d.w + 15000000) <= b.threshold
