-- Campaign days and keyword totals from the landed responses.
SELECT
    report_id,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    if(k.entity_id IS NULL, 'campaign', 'keyword') AS row_level,
    CASE
        WHEN row_level = 'keyword' THEN period_start
        WHEN regexp_full_match(item ->> 'dateStart', '\d{4}-\d\d-\d\d') THEN try_cast(item ->> 'dateStart' AS DATE)
    END AS event_date,
    c.brand,
    c.customer_id,
    c.entity_id AS campaign_id,
    coalesce(c.name, '(unnamed)') AS campaign_name,
    coalesce(c.campaign_type, 'UNKNOWN') AS campaign_type,
    coalesce(g.entity_id, '') AS adgroup_id,
    if(g.entity_id IS NULL, '', coalesce(g.name, '(unnamed)')) AS adgroup_name,
    coalesce(k.entity_id, '') AS keyword_id,
    coalesce(k.name, '') AS keyword,
    coalesce(k.status, '') AS keyword_status,
    coalesce(k.bid_amt, 0) AS bid_amt,
    trunc(numbers[1])::BIGINT AS impressions,
    trunc(numbers[2])::BIGINT AS clicks,
    numbers[3] AS cost_krw,
    trunc(numbers[4])::BIGINT AS conversions,
    numbers[5] AS conversion_value,
    numbers[6] AS ctr,
    numbers[7] AS cpc,
    numbers[8] AS avg_rank
FROM {{search_items}} r
LEFT JOIN search_entities k ON report = 'keyword_total' AND k.entity_type = 'keyword' AND k.entity_id = r.entity_id
LEFT JOIN search_entities g ON g.entity_type = 'adgroup' AND g.entity_id = k.parent_id
JOIN search_entities c
    ON c.entity_type = 'campaign' AND c.entity_id = if(report = 'campaign_daily', r.entity_id, g.parent_id)
WHERE event_date IS NOT NULL
