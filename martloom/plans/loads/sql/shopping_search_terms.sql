-- Search terms of shopping campaigns.
SELECT
    report_id,
    coalesce(if(regexp_full_match(item ->> 'date', '\d{4}-\d\d-\d\d'), try_cast(item ->> 'date' AS DATE), NULL),
        period_end) AS event_date,
    c.brand,
    c.customer_id,
    c.entity_id AS campaign_id,
    coalesce(c.name, '') AS campaign_name,
    c.campaign_type,
    g.entity_id AS adgroup_id,
    coalesce(g.name, '') AS adgroup_name,
    coalesce(item ->> 'nccKeywordId', '') AS keyword_id,
    coalesce(nullif(item ->> 'searchKeyword', ''), item ->> 'keyword') AS keyword,
    'SEARCH_KW' AS keyword_status,
    0::DOUBLE AS bid_amt,
    trunc(numbers[1])::BIGINT AS impressions,
    trunc(numbers[2])::BIGINT AS clicks,
    numbers[3] AS cost_krw,
    trunc(numbers[4])::BIGINT AS conversions,
    numbers[5] AS conversion_value,
    numbers[6] AS ctr,
    numbers[7] AS cpc,
    numbers[8] AS avg_rank
FROM {{search_items}} r
JOIN search_entities g ON g.entity_type = 'adgroup' AND g.entity_id = r.entity_id
JOIN search_entities c ON c.entity_type = 'campaign' AND c.entity_id = g.parent_id
WHERE report = 'shopping_terms' AND c.campaign_type = 'SHOPPING' AND keyword <> ''
