-- Mean daily visits during each valid campaign against the store's mean over its active days.
WITH {{visits}}, {{requests}},
daily AS (SELECT store_id, dt, count(*) AS n FROM visits GROUP BY ALL),
hist AS (SELECT store_id, sum(n) AS hv, count(*) AS hd FROM daily GROUP BY ALL),
during AS (
    SELECT r.campaign_id, sum(d.n) AS cv FROM requests r
    JOIN daily d ON d.store_id = r.store_id AND d.dt BETWEEN r.s AND r.e GROUP BY ALL
)
SELECT r.campaign_id, r.store_id, CAST(coalesce(d.cv, 0) AS BIGINT) AS campaign_visits,
       CAST(r.e - r.s + 1 AS INTEGER) AS campaign_days,
       CAST(coalesce(h.hv, 0) AS BIGINT) AS history_visits, CAST(coalesce(h.hd, 0) AS BIGINT) AS history_days,
       CASE WHEN h.hv > 0 THEN (coalesce(d.cv, 0)::DOUBLE / (r.e - r.s + 1)) / (h.hv::DOUBLE / h.hd) END AS lift
FROM requests r LEFT JOIN during d USING (campaign_id) LEFT JOIN hist h USING (store_id)
