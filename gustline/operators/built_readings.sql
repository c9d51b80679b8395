-- Accepted answers of complete calls shaped into readings.
SELECT request_id, locations[i].location_id AS location_id, locations[i].city AS city,
       locations[i].admin_name AS province,
       CASE WHEN isnan(responses[i][1]) THEN responses[i][1] ELSE round_even(responses[i][1], 2) END AS temperature,
       CAST(trunc(responses[i][2]) AS INTEGER) AS humidity,
       CASE WHEN isnan(responses[i][3]) THEN responses[i][3] ELSE round_even(responses[i][3], 2) END AS wind_speed,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS "timestamp"
FROM (
    SELECT *, unnest(range(1, len(locations) + 1)) AS i
    FROM provider_responses
    WHERE responses IS NOT NULL AND len(responses) > 0 AND len(responses) = len(locations)
) t
WHERE responses[i] IS NOT NULL AND len(responses[i]) >= 3
  AND responses[i][1] IS NOT NULL AND responses[i][2] IS NOT NULL AND responses[i][3] IS NOT NULL
  AND isfinite(responses[i][2])
