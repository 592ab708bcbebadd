-- Visits of every day.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power FROM visits
