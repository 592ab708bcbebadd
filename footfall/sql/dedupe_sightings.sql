-- One row per distinct raw sighting, keeping its earliest arrival and then the smallest file.
SELECT store_id, mac, first_seen, last_seen, power, src_path, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, mac, first_seen, last_seen, power
                                 ORDER BY received_at, src_path) AS rn
    FROM sightings
) WHERE rn = 1
