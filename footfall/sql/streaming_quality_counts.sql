-- Rows, side-car rows, unparseable rows and rows without a device per store and arrival date.
WITH {{visits}},
all_rows AS (
    SELECT s.store_id, CAST(s.received_at AS DATE) AS received_date, suffix(s.src_path, 'metadata') AS sidecar,
           s.mac
    FROM sightings s
),
bad AS (
    SELECT store_id, CAST(received_at AS DATE) AS received_date, count(*) AS bad_time
    FROM parsed WHERE fs IS NULL OR ls IS NULL GROUP BY ALL
)
SELECT a.store_id, a.received_date, count(*) AS rows,
       count(*) FILTER (WHERE a.sidecar) AS sidecar,
       coalesce(max(b.bad_time), 0) AS bad_time,
       count(*) FILTER (WHERE NOT a.sidecar AND (a.mac IS NULL OR a.mac = '')) AS null_mac
FROM all_rows a LEFT JOIN bad b ON b.store_id = a.store_id AND b.received_date = a.received_date
GROUP BY a.store_id, a.received_date
