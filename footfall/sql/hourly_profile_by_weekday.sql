-- Mean arrivals per store, ISO weekday and hour over the store's active days of that weekday.
WITH {{visits}},
per_hour AS (
    SELECT store_id, CAST(isodow(dt) AS INTEGER) AS weekday, CAST(hour(first_seen) AS INTEGER) AS hour,
           count(*) AS visits
    FROM visits GROUP BY ALL
),
days AS (
    SELECT store_id, CAST(isodow(dt) AS INTEGER) AS weekday, count(DISTINCT dt) AS active_days
    FROM visits GROUP BY ALL
)
SELECT p.store_id, p.weekday, p.hour, p.visits, d.active_days, p.visits::DOUBLE / d.active_days AS avg_visits
FROM per_hour p JOIN days d USING (store_id, weekday)
