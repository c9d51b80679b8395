-- Each answer of a complete call next to the location at its position.
SELECT request_id, CAST(i - 1 AS INTEGER) AS position, tick,
       locations[i].location_id AS location_id, locations[i].city AS city,
       locations[i].admin_name AS admin_name, responses[i] AS answer
FROM (
    SELECT *, unnest(range(1, len(locations) + 1)) AS i
    FROM provider_responses
    WHERE responses IS NOT NULL AND len(responses) > 0 AND len(responses) = len(locations)
) t
