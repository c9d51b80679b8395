-- Catalog rows with an unusable coordinate and which one.
SELECT location_id, city, admin_name, lat, lng,
       CASE WHEN NOT lat_ok AND NOT lng_ok THEN 'bad_both' WHEN NOT lat_ok THEN 'bad_lat' ELSE 'bad_lng' END AS reason
FROM (
    SELECT *,
           coalesce(regexp_full_match(trim(lat, E' \t\n\r\x0B\x0C'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS lat_ok,
           coalesce(regexp_full_match(trim(lng, E' \t\n\r\x0B\x0C'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS lng_ok
    FROM locations
) t
WHERE NOT (lat_ok AND lng_ok)
