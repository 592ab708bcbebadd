-- Hourly arrivals of alder_01 from 2024-02-12 to 2024-02-18.
WITH {{visits}}
SELECT CAST(date_trunc('hour', first_seen) AS DATE) AS time, date_trunc('hour', first_seen) AS hour,
       count(*) AS visits
FROM visits
WHERE store_id = 'alder_01' AND dt BETWEEN DATE '2024-02-12' AND DATE '2024-02-18'
GROUP BY ALL ORDER BY hour
