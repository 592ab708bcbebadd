-- Visits of one day, 2024-02-14.
WITH {{visits}}
SELECT store_id, dt, mac, first_seen, last_seen, power
FROM visits WHERE dt = DATE '2024-02-14'
