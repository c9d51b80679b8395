-- Longest silence between consecutive distinct event times per place.
WITH r AS (
    SELECT city, province, event_time FROM decoded
    WHERE event_time IS NOT NULL AND event_time <= broker_time + INTERVAL 1 HOUR
),
counts AS (SELECT city, province, count(*) AS n_readings FROM r GROUP BY city, province),
times AS (SELECT DISTINCT city, province, epoch_us(event_time) AS t FROM r),
gaps AS (
    SELECT city, province, t - lag(t) OVER (PARTITION BY city, province ORDER BY t) AS gap,
           lag(t) OVER (PARTITION BY city, province ORDER BY t) AS start
    FROM times
),
best AS (
    SELECT city, province, max(gap) AS gap, arg_min(start, {'g': -gap, 's': start}) AS start
    FROM gaps WHERE gap IS NOT NULL GROUP BY city, province
)
SELECT c.city, c.province, c.n_readings, b.gap / 1000000.0 AS max_gap_s, make_timestamp(b.start) AS gap_start
FROM counts c LEFT JOIN best b ON c.city IS NOT DISTINCT FROM b.city AND c.province IS NOT DISTINCT FROM b.province
