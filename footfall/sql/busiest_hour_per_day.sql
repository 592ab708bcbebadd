-- Arrival hour with the most visits per store and day; earliest hour on a tie.
WITH {{visits}},
hourly AS (
    SELECT store_id, dt, date_trunc('hour', first_seen) AS hour, count(*) AS visits
    FROM visits GROUP BY ALL
)
SELECT store_id, dt, hour, visits FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, dt ORDER BY visits DESC, hour) AS rn
    FROM hourly
) WHERE rn = 1
