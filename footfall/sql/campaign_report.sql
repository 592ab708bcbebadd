-- Target (2024-02-12 to 2024-02-18) and compare hourly series of store alder_01.
WITH {{visits}},
h AS (
    SELECT dt, date_trunc('hour', first_seen) AS hour FROM visits WHERE store_id = 'alder_01'
)
SELECT 'target' AS series, CAST(hour AS DATE) AS time, hour, count(*) AS visits
FROM h WHERE dt BETWEEN DATE '2024-02-12' AND DATE '2024-02-18' GROUP BY ALL
UNION ALL
SELECT 'compare', CAST(hour AS DATE), hour, count(*) FROM h GROUP BY ALL
