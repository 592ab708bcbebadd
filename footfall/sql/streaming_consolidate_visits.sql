-- Visits over every sighting, as a stream that has read the whole table leaves them.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power FROM visits
