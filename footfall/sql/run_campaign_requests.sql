-- Target and compare hourly series of every valid campaign request.
WITH {{visits}}, {{requests}},
hourly AS (
    SELECT store_id, dt, date_trunc('hour', first_seen) AS hour, count(*) AS visits FROM visits GROUP BY ALL
)
SELECT r.campaign_id, 'target' AS series, CAST(h.hour AS DATE) AS time, h.hour, sum(h.visits)::BIGINT AS visits
FROM requests r JOIN hourly h ON h.store_id = r.store_id AND h.dt BETWEEN r.s AND r.e
GROUP BY ALL
UNION ALL
SELECT r.campaign_id, 'compare', CAST(h.hour AS DATE), h.hour, sum(h.visits)::BIGINT
FROM requests r JOIN hourly h ON h.store_id = r.store_id
GROUP BY ALL
