-- Place keys that agree after NFC normalisation and trimming but differ in bytes.
WITH pairs AS (
    SELECT city, province, count(*) AS n_messages,
           regexp_replace(nfc_normalize(city), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS canonical_city,
           regexp_replace(nfc_normalize(province), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS canonical_province
    FROM decoded WHERE city IS NOT NULL AND province IS NOT NULL
    GROUP BY city, province
)
SELECT city, province, canonical_city, canonical_province, n_messages FROM pairs
WHERE (canonical_city, canonical_province) IN (
    SELECT canonical_city, canonical_province FROM pairs GROUP BY ALL HAVING count(*) >= 2
)
