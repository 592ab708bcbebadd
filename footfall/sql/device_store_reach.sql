-- Devices by the number of distinct stores they were seen in.
WITH {{visits}},
per_device AS (SELECT mac, count(DISTINCT store_id) AS stores FROM visits WHERE mac IS NOT NULL GROUP BY mac)
SELECT stores, count(*) AS devices FROM per_device GROUP BY stores
