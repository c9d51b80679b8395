-- Timed readings with the coordinates of their station when exactly one matches.
WITH stations AS (
    SELECT city, admin_name AS province, count(*) AS n_matches,
           min(location_id) AS location_id, arg_min(lat, location_id) AS lat, arg_min(lng, location_id) AS lng
    FROM @catalog_load@ c
    WHERE city IS NOT NULL AND admin_name IS NOT NULL
    GROUP BY city, admin_name
)
SELECT r.msg_offset, r.city, r.province, r.event_time, r.temperature,
       coalesce(s.n_matches, 0) AS n_matches,
       CASE WHEN s.n_matches = 1 THEN s.location_id END AS location_id,
       CASE WHEN s.n_matches = 1 THEN s.lat END AS lat,
       CASE WHEN s.n_matches = 1 THEN s.lng END AS lng
FROM decoded r LEFT JOIN stations s ON r.city = s.city AND r.province = s.province
WHERE r.event_time IS NOT NULL
