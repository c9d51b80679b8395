-- Usable stations no timed reading names.
SELECT location_id, city, admin_name FROM @catalog_load@ c
WHERE NOT EXISTS (
    SELECT 1 FROM decoded r
    WHERE r.event_time IS NOT NULL AND r.city = c.city AND r.province = c.admin_name
)
