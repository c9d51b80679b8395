-- Reading keys that match no usable station.
SELECT city, province, count(*) AS n_readings FROM decoded r
WHERE event_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM @catalog_load@ c WHERE c.city = r.city AND c.admin_name = r.province)
GROUP BY city, province
