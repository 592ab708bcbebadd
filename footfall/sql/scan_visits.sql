-- All visits, as read back from the partitioned table.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power FROM visits
