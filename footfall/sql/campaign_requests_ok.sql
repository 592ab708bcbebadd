-- Valid campaign requests with their parsed dates (shared opening of the campaign statements).
requests AS (
    SELECT campaign_id, store_name AS store_id,
           CAST(try_strptime(campaign_start, '%Y-%m-%d') AS DATE) AS s,
           CAST(try_strptime(campaign_end, '%Y-%m-%d') AS DATE) AS e
    FROM campaigns
    WHERE campaign_type = 'compareAll'
      AND regexp_full_match(campaign_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(campaign_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(campaign_start, '%Y-%m-%d') IS NOT NULL
      AND try_strptime(campaign_end, '%Y-%m-%d') IS NOT NULL
      AND try_strptime(campaign_start, '%Y-%m-%d') <= try_strptime(campaign_end, '%Y-%m-%d')
      AND store_name IN (SELECT store_id FROM stores)
)
