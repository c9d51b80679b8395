-- Per poll tick: locations requested, answers received, readings sent, failed calls.
WITH calls AS (
    SELECT tick, locations, responses,
           responses IS NOT NULL AND len(responses) > 0 AND len(responses) = len(locations) AS complete
    FROM provider_responses
),
sent AS (
    SELECT tick, count(*) AS n FROM (
        SELECT tick, unnest(responses) AS a FROM calls WHERE complete
    ) x
    WHERE a IS NOT NULL AND len(a) >= 3 AND a[1] IS NOT NULL AND a[2] IS NOT NULL AND a[3] IS NOT NULL AND isfinite(a[2])
    GROUP BY tick
)
SELECT c.tick, c.locations_requested, c.responses_received, coalesce(s.n, 0) AS readings_sent, c.calls_failed
FROM (
    SELECT tick, CAST(sum(len(locations)) AS BIGINT) AS locations_requested,
           CAST(coalesce(sum(len(responses)), 0) AS BIGINT) AS responses_received,
           count(*) FILTER (WHERE responses IS NULL OR len(responses) = 0) AS calls_failed
    FROM calls GROUP BY tick
) c LEFT JOIN sent s ON c.tick = s.tick
