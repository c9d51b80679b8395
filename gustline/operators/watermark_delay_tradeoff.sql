-- Late drops and appended rows of the statistics stream per candidate delay.
WITH d AS (
    SELECT date_trunc('minute', broker_time) AS minute, city, province, event_time,
           (epoch_us(event_time) // 15000000) * 15000000 AS w
    FROM decoded
),
per_minute AS (SELECT minute, max(event_time) AS mx FROM d GROUP BY minute),
numbered AS (
    SELECT minute, row_number() OVER (ORDER BY minute) - 1 AS batch,
           max(mx) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
    FROM per_minute
),
batches AS (SELECT minute, batch, lag(m, 2) OVER (ORDER BY minute) AS m2 FROM numbered),
r AS (
    SELECT d.*, b.batch, b.m2, dl.delay
    FROM d JOIN batches b USING (minute), (SELECT unnest([0, 15, 30, 60, 300, 3600]) AS delay) dl
    WHERE d.event_time IS NOT NULL
),
g AS (
    SELECT delay, w, city, province, batch, count(*) AS n,
           count(*) FILTER (WHERE m2 IS NOT NULL AND make_timestamp(w + 15000000) <= m2 - to_seconds(delay)) AS n_late
    FROM r GROUP BY delay, w, city, province, batch
)
SELECT CAST(delay AS BIGINT) AS delay_seconds, CAST(sum(n) AS BIGINT) AS n_timed, CAST(sum(n_late) AS BIGINT) AS n_dropped,
       sum(n_late) / sum(n) AS share_dropped, count(*) FILTER (WHERE n > n_late) AS n_appended_rows
FROM g GROUP BY delay
