-- Store-day partitions holding visits of 2024-02-14.
WITH {{visits}}
SELECT DISTINCT store_id, dt FROM visits WHERE dt = DATE '2024-02-14'
