-- Hourly arrivals of alder_01 over all history.
WITH {{visits}}
SELECT CAST(date_trunc('hour', first_seen) AS DATE) AS time, date_trunc('hour', first_seen) AS hour,
       count(*) AS visits
FROM visits WHERE store_id = 'alder_01'
GROUP BY ALL ORDER BY hour
