-- Good sightings with both times parsed.
WITH {{visits}}
SELECT store_id, mac, fs AS first_seen, ls AS last_seen, power, src_path, received_at
FROM parsed WHERE fs IS NOT NULL AND ls IS NOT NULL
