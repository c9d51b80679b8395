-- Per micro-batch: arrivals, timed readings, late drops, watermark, groups updated.
WITH d AS (
    SELECT msg_offset, date_trunc('minute', broker_time) AS minute, city, province, event_time,
           (epoch_us(event_time) // 15000000) * 15000000 AS w
    FROM decoded
),
per_minute AS (SELECT minute, count(*) AS n_messages, count(event_time) AS n_timed, max(event_time) AS mx FROM d GROUP BY minute),
numbered AS (
    SELECT *, max(mx) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM per_minute
),
batches AS (
    SELECT minute, n_messages, n_timed,
           lag(m, 1) OVER (ORDER BY minute) - INTERVAL 30 SECOND AS watermark,
           lag(m, 2) OVER (ORDER BY minute) - INTERVAL 30 SECOND AS threshold
    FROM numbered
),
classified AS (
    SELECT d.minute, d.w, d.city, d.province,
           b.threshold IS NOT NULL AND make_timestamp(d.w + 15000000) <= b.threshold AS late
    FROM d JOIN batches b USING (minute) WHERE d.event_time IS NOT NULL
),
per_batch AS (
    SELECT minute, count(*) FILTER (WHERE late) AS n_dropped,
           count(DISTINCT {'w': w, 'c': city, 'p': province}) FILTER (WHERE NOT late) AS n_groups_updated
    FROM classified GROUP BY minute
)
SELECT b.minute AS batch_minute, b.n_messages, b.n_timed, coalesce(p.n_dropped, 0) AS n_dropped,
       b.watermark, coalesce(p.n_groups_updated, 0) AS n_groups_updated
FROM batches b LEFT JOIN per_batch p USING (minute)
