-- The raw sightings as stored.
SELECT store_id, mac, first_seen, last_seen, power, src_path, received_at FROM sightings
