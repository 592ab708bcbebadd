-- Visits per store and whole-minute length band over all history.
WITH {{visits}},
lengths AS (
    SELECT store_id, CAST(trunc((epoch(last_seen) - epoch(first_seen)) / 60) AS BIGINT) AS m FROM visits
)
SELECT store_id,
       CASE WHEN m < 0 THEN 'negative' WHEN m <= 4 THEN '0-4' WHEN m <= 14 THEN '5-14'
            WHEN m <= 29 THEN '15-29' WHEN m <= 59 THEN '30-59' WHEN m <= 119 THEN '60-119'
            ELSE '120+' END AS band,
       count(*) AS visits
FROM lengths GROUP BY ALL
