-- Groups of catalog rows with identical raw content.
SELECT min(location_id) AS first_location_id, count(*) AS n_rows, list_sort(list(location_id)) AS location_ids
FROM locations
GROUP BY city, lat, lng, country, iso2, admin_name, capital, population, population_proper
HAVING count(*) >= 2
