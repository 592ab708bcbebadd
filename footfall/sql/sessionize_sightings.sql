-- Sessions of each device: a sighting more than 30 minutes after the latest end so far opens a new one.
WITH {{visits}},
s AS (
    SELECT DISTINCT store_id, mac, fs AS start, ls AS "end", power FROM parsed
    WHERE fs IS NOT NULL AND ls IS NOT NULL AND mac IS NOT NULL AND ls >= fs
),
flagged AS (
    SELECT *, CASE WHEN max("end") OVER (PARTITION BY store_id, mac ORDER BY start, "end"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE >= start
                   THEN 0 ELSE 1 END AS opens
    FROM s
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY store_id, mac ORDER BY start, "end"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT store_id, mac, min(start) AS session_start, max("end") AS session_end,
       count(*) AS sightings, min(power) AS power
FROM numbered GROUP BY store_id, mac, session
