-- Distinct addressed devices whose parsed sightings cover each store and clock minute.
WITH {{visits}},
s AS (
    SELECT store_id, mac, date_trunc('minute', fs) AS a, date_trunc('minute', ls) AS b FROM parsed
    WHERE fs IS NOT NULL AND ls IS NOT NULL AND mac IS NOT NULL AND ls >= fs
),
m AS (SELECT store_id, mac, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM s)
SELECT store_id, minute, count(DISTINCT mac) AS devices FROM m GROUP BY ALL
