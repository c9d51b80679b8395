-- Catalog profile per province.
SELECT admin_name, count(*) AS n_locations,
       count(*) FILTER (WHERE lat_ok AND lng_ok) AS n_usable,
       count(DISTINCT city) AS n_cities
FROM (
    SELECT *,
           coalesce(regexp_full_match(trim(lat, E' \t\n\r\x0B\x0C'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS lat_ok,
           coalesce(regexp_full_match(trim(lng, E' \t\n\r\x0B\x0C'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS lng_ok
    FROM locations
) t
GROUP BY admin_name
