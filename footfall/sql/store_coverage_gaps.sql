-- Open days of listed stores, within the data's first and last visit day, without any visit.
WITH {{visits}},
span AS (SELECT min(dt) AS lo, max(dt) AS hi FROM visits),
days AS (
    SELECT s.store_id, CAST(unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS DATE) AS dt,
           s.opened_on, s.closed_on
    FROM stores s, span WHERE s.listed
)
SELECT store_id, dt FROM days
WHERE opened_on <= dt AND (closed_on IS NULL OR dt < closed_on)
  AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.store_id = days.store_id AND v.dt = days.dt)
