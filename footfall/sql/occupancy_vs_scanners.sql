-- Peak occupancy per store-day against the store's scanner count.
WITH {{visits}},
p AS (SELECT * FROM visits WHERE mac IS NOT NULL AND last_seen >= first_seen),
instants AS (SELECT DISTINCT store_id, dt, first_seen AS t FROM p),
counts AS (
    SELECT i.store_id, i.dt, count(*) AS present
    FROM instants i JOIN p b ON b.store_id = i.store_id AND b.dt = i.dt AND b.first_seen <= i.t AND i.t <= b.last_seen
    GROUP BY i.store_id, i.dt, i.t
),
peaks AS (SELECT store_id, dt, max(present) AS peak FROM counts GROUP BY ALL)
SELECT k.store_id, k.dt, k.peak, s.scanner_count,
       CASE WHEN s.scanner_count > 0 THEN k.peak::DOUBLE / s.scanner_count END AS per_scanner
FROM peaks k JOIN stores s USING (store_id)
