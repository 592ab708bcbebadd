-- Stores grouped into components linked by pairs sharing at least 25 devices.
WITH RECURSIVE {{visits}},
w AS (SELECT DISTINCT store_id, mac FROM visits WHERE mac IS NOT NULL),
nodes AS (SELECT DISTINCT store_id FROM visits),
edges AS (
    SELECT a.store_id AS a, b.store_id AS b FROM w a JOIN w b ON a.mac = b.mac AND a.store_id <> b.store_id
    GROUP BY ALL HAVING count(*) >= 25
),
reach(a, b) AS (
    SELECT store_id, store_id FROM nodes
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
),
comp AS (SELECT a AS store_id, min(b) AS component FROM reach GROUP BY a)
SELECT store_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
