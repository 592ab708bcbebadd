-- Raw sightings except rows of side-car files.
SELECT store_id, mac, first_seen, last_seen, power, src_path, received_at FROM sightings
WHERE NOT suffix(src_path, 'metadata')
