-- Visits of the seven days before 2024-02-18.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power FROM visits
WHERE dt BETWEEN DATE '2024-02-11' AND DATE '2024-02-17'
