-- Quality profile of non-side-car sightings per store and day of the parsed first time.
WITH {{visits}},
r AS (
    SELECT *, CASE WHEN fs IS NOT NULL AND ls IS NOT NULL THEN CAST(fs AS DATE) END AS day FROM parsed
),
g AS (
    SELECT store_id, day, count(*) AS rows,
           count(*) FILTER (WHERE day IS NULL) AS bad_time,
           count(*) FILTER (WHERE mac IS NULL OR mac = '') AS null_mac,
           count(*) FILTER (WHERE day IS NOT NULL AND CAST(ls AS DATE) <> day) AS overnight,
           count(*) FILTER (WHERE day IS NOT NULL AND ls < fs) AS reversed,
           count(*) FILTER (WHERE day IS NOT NULL AND received_at >= day + INTERVAL 1 DAY + INTERVAL 3 HOUR) AS late
    FROM r GROUP BY ALL
),
d AS (
    SELECT store_id, day, count(*) AS distinct_rows FROM (
        SELECT DISTINCT store_id, mac, first_seen, last_seen, power, src_path, received_at, day FROM r
    ) GROUP BY ALL
)
SELECT g.store_id, g.day, g.rows, g.bad_time, g.null_mac, g.overnight, g.reversed,
       g.rows - d.distinct_rows AS repeats, g.late
FROM g JOIN d ON d.store_id = g.store_id AND d.day IS NOT DISTINCT FROM g.day
