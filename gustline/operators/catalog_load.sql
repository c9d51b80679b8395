-- Usable catalog rows with typed coordinates and population counts.
SELECT location_id, city, admin_name,
       CAST(trim(lat, E' \t\n\r\x0B\x0C') AS DOUBLE) AS lat,
       CAST(trim(lng, E' \t\n\r\x0B\x0C') AS DOUBLE) AS lng,
       capital,
       CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS population,
       CASE WHEN regexp_full_match(population_proper, '[0-9]+') THEN TRY_CAST(population_proper AS BIGINT) END AS population_proper
FROM locations
WHERE coalesce(regexp_full_match(trim(lat, E' \t\n\r\x0B\x0C'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
  AND coalesce(regexp_full_match(trim(lng, E' \t\n\r\x0B\x0C'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
