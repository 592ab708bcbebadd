-- Visits of February in every year.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power FROM visits WHERE month(dt) = 2
