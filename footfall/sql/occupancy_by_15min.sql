-- Distinct devices present in each store per quarter hour.
WITH {{visits}},
p AS (
    SELECT store_id, mac,
           date_trunc('hour', first_seen) + to_minutes(CAST(minute(first_seen) // 15 * 15 AS BIGINT)) AS a,
           date_trunc('hour', last_seen) + to_minutes(CAST(minute(last_seen) // 15 * 15 AS BIGINT)) AS b
    FROM visits WHERE mac IS NOT NULL AND last_seen >= first_seen
),
s AS (SELECT store_id, mac, unnest(generate_series(a, b, INTERVAL 15 MINUTE)) AS slot FROM p)
SELECT store_id, slot, count(DISTINCT mac) AS devices FROM s GROUP BY ALL
