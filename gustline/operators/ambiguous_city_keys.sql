-- Reading keys that name two or more usable stations.
SELECT city, admin_name, count(*) AS n_locations, list_sort(list(location_id)) AS location_ids
FROM @catalog_load@ c
WHERE city IS NOT NULL AND admin_name IS NOT NULL
GROUP BY city, admin_name HAVING count(*) >= 2
