-- Arrival lag of timed readings per broker hour.
SELECT date_trunc('hour', broker_time) AS hour, count(*) AS n_timed,
       count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 30000000) AS n_over_30s,
       count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 3600000000) AS n_over_1h,
       count(*) FILTER (WHERE event_time > broker_time) AS n_future
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1
