-- Each campaign request with 'ok' or the first failing check: type, dates, order, store.
WITH r AS (
    SELECT *,
        CASE WHEN regexp_full_match(campaign_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(campaign_start, '%Y-%m-%d') AS DATE) END AS s,
        CASE WHEN regexp_full_match(campaign_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(campaign_end, '%Y-%m-%d') AS DATE) END AS e
    FROM campaigns
)
SELECT campaign_id,
       CASE WHEN campaign_type IS NULL OR campaign_type <> 'compareAll' THEN 'type'
            WHEN s IS NULL OR e IS NULL THEN 'dates'
            WHEN s > e THEN 'order'
            WHEN store_name IS NULL OR store_name NOT IN (SELECT store_id FROM stores) THEN 'store'
            ELSE 'ok' END AS status
FROM r
