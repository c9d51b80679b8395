-- Per UTC hour of the poll tick: how provider calls ended.
SELECT date_trunc('hour', TIMESTAMP '2025-06-02 00:00:00' + to_seconds(30 * tick)) AS hour,
       count(*) AS n_calls,
       count(*) FILTER (WHERE responses IS NULL) AS n_failed,
       count(*) FILTER (WHERE responses IS NOT NULL AND len(responses) = 0) AS n_empty,
       count(*) FILTER (WHERE len(responses) > 0 AND len(responses) <> len(locations)) AS n_mismatched,
       count(*) FILTER (WHERE len(responses) > 0 AND len(responses) = len(locations)) AS n_complete
FROM provider_responses
GROUP BY 1
