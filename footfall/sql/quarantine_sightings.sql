-- Sightings with an unparseable time, and which time is bad.
WITH {{visits}}
SELECT store_id, mac, first_seen, last_seen, power, src_path, received_at,
       CASE WHEN fs IS NULL AND ls IS NULL THEN 'both'
            WHEN fs IS NULL THEN 'first_seen' ELSE 'last_seen' END AS reason
FROM parsed WHERE fs IS NULL OR ls IS NULL
