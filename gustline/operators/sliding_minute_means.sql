-- One-minute windows sliding every 15 seconds.
SELECT make_timestamp(w) + INTERVAL 7 HOUR AS window_start,
       make_timestamp(w + 60000000) + INTERVAL 7 HOUR AS window_end,
       city, province, avg(temperature) AS avg_temp, avg(wind_speed) AS avg_wind_speed, count(*) AS n_readings
FROM (
    SELECT *, (epoch_us(event_time) // 15000000) * 15000000 - k * 15000000 AS w
    FROM decoded, (SELECT unnest([0, 1, 2, 3]) AS k) ks
    WHERE event_time IS NOT NULL
) t
GROUP BY w, city, province
