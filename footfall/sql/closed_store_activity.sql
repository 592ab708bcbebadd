-- Store-days with visits at unknown store ids, before opening, or from the closing day on.
WITH {{visits}},
daily AS (SELECT store_id, dt, count(*) AS visits FROM visits GROUP BY ALL),
r AS (
    SELECT d.store_id, d.dt,
           CASE WHEN s.store_id IS NULL THEN 'unknown'
                WHEN d.dt < s.opened_on THEN 'not_open'
                WHEN s.closed_on IS NOT NULL AND d.dt >= s.closed_on THEN 'closed' END AS reason,
           d.visits
    FROM daily d LEFT JOIN stores s USING (store_id)
)
SELECT * FROM r WHERE reason IS NOT NULL
