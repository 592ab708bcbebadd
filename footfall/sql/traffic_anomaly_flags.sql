-- Robust score of each store-day's visits against the store's days of the same weekday.
WITH {{visits}},
daily AS (SELECT store_id, dt, isodow(dt) AS weekday, count(*) AS visits FROM visits GROUP BY ALL),
med AS (SELECT store_id, weekday, median(visits::DOUBLE) AS m FROM daily GROUP BY ALL),
dev AS (
    SELECT d.store_id, d.weekday, median(abs(d.visits - m.m)) AS mad
    FROM daily d JOIN med m USING (store_id, weekday) GROUP BY ALL
)
SELECT d.store_id, d.dt, d.visits, m.m AS median,
       CASE WHEN x.mad <> 0 THEN (d.visits - m.m) / x.mad END AS score,
       (x.mad <> 0 AND abs((d.visits - m.m) / x.mad) > 3.5) OR (x.mad = 0 AND d.visits <> m.m) AS flagged
FROM daily d JOIN med m USING (store_id, weekday) JOIN dev x USING (store_id, weekday)
