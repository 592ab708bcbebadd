-- Visits from 2024-02-12 to 2024-02-18.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power FROM visits
WHERE dt BETWEEN DATE '2024-02-12' AND DATE '2024-02-18'
