-- Answers of complete calls that cannot become readings.
SELECT request_id, position, location_id, reason FROM (
    SELECT request_id, CAST(i - 1 AS INTEGER) AS position, locations[i].location_id AS location_id,
           CASE WHEN responses[i] IS NULL OR len(responses[i]) < 3 THEN 'too_few_values'
                WHEN responses[i][1] IS NULL OR responses[i][2] IS NULL OR responses[i][3] IS NULL THEN 'null_value'
                WHEN NOT isfinite(responses[i][2]) THEN 'bad_humidity' END AS reason
    FROM (
        SELECT *, unnest(range(1, len(locations) + 1)) AS i
        FROM provider_responses
        WHERE responses IS NOT NULL AND len(responses) > 0 AND len(responses) = len(locations)
    ) t
) r
WHERE reason IS NOT NULL
