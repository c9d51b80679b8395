-- Usable locations grouped into provider requests of 56, ordered by id.
SELECT CAST(location_id // 56 AS BIGINT) AS request_id,
       list_sort(list({'location_id': location_id, 'city': city, 'admin_name': admin_name, 'lat': lat, 'lng': lng})) AS locations,
       CAST(count(*) AS INTEGER) AS n_locations
FROM @catalog_load@ c
GROUP BY 1
