-- Continuous hourly series per place with hours without readings filled forward.
WITH r AS (
    SELECT city, province, event_time, temperature, wind_speed FROM decoded
    WHERE event_time IS NOT NULL AND event_time <= broker_time + INTERVAL 1 HOUR
),
hourly AS (
    SELECT city, province, date_trunc('hour', event_time) AS h, avg(temperature) AS t, avg(wind_speed) AS w
    FROM r GROUP BY city, province, h
),
span AS (SELECT city, province, min(h) AS lo, max(h) AS hi FROM hourly GROUP BY city, province),
series AS (SELECT city, province, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span),
joined AS (
    SELECT s.city, s.province, s.h, hr.h IS NOT NULL AS has, hr.t, hr.w
    FROM series s LEFT JOIN hourly hr
      ON s.city IS NOT DISTINCT FROM hr.city AND s.province IS NOT DISTINCT FROM hr.province AND s.h = hr.h
),
carried AS (
    SELECT *, last_value(CASE WHEN has THEN {'t': t, 'w': w} END IGNORE NULLS)
              OVER (PARTITION BY city, province ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
    FROM joined
)
SELECT h + INTERVAL 7 HOUR AS hour_start, city, province, NOT has AS filled, m.t AS avg_temp, m.w AS avg_wind_speed
FROM carried
