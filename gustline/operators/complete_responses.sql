-- Provider calls whose answer list is present and as long as the request.
SELECT request_id, tick, CAST(len(locations) AS INTEGER) AS n_locations
FROM provider_responses
WHERE responses IS NOT NULL AND len(responses) > 0 AND len(responses) = len(locations)
