-- Per UTC hour of the poll tick: seconds from tick to answer.
SELECT hour, count(*) AS n_calls, avg(lat) AS avg_latency_s, max(lat) AS max_latency_s FROM (
    SELECT date_trunc('hour', TIMESTAMP '2025-06-02 00:00:00' + to_seconds(30 * tick)) AS hour,
           (epoch_us(fetched_at) - epoch_us(TIMESTAMP '2025-06-02 00:00:00' + to_seconds(30 * tick))) / 1000000.0 AS lat
    FROM provider_responses
) t GROUP BY hour
