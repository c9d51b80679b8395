-- Append-mode output: each closed window group once.
WITH d AS (
    SELECT date_trunc('minute', broker_time) AS minute, city, province, temperature, wind_speed, event_time,
           (epoch_us(event_time) // 15000000) * 15000000 AS w
    FROM decoded
),
per_minute AS (SELECT minute, max(event_time) AS mx FROM d GROUP BY minute),
numbered AS (SELECT minute, max(mx) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM per_minute),
batches AS (SELECT minute, lag(m, 2) OVER (ORDER BY minute) - INTERVAL 30 SECOND AS threshold FROM numbered),
kept AS (
    SELECT d.* FROM d JOIN batches b USING (minute)
    WHERE d.event_time IS NOT NULL AND (b.threshold IS NULL OR make_timestamp(d.w + 15000000) > b.threshold)
)
SELECT make_timestamp(w) + INTERVAL 7 HOUR AS window_start,
       make_timestamp(w + 15000000) + INTERVAL 7 HOUR AS window_end, city, province,
       avg(temperature) AS avg_temp, avg(wind_speed) AS avg_wind_speed
FROM kept
GROUP BY w, city, province
HAVING make_timestamp(w + 15000000) <= (SELECT max(event_time) FROM decoded) - INTERVAL 30 SECOND
