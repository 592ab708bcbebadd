-- Parsed sightings starting and ending on 2024-02-14.
WITH {{visits}}
SELECT store_id, mac, fs AS first_seen, ls AS last_seen, power, src_path, received_at, CAST(fs AS DATE) AS dt
FROM parsed
WHERE fs IS NOT NULL AND ls IS NOT NULL AND CAST(fs AS DATE) = CAST(ls AS DATE) AND CAST(fs AS DATE) = DATE '2024-02-14'
