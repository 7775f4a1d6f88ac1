-- The latest fetch of each delivery breakdown, in won.
WITH latest AS (
    SELECT
        *,
        coalesce(account_currency, 'USD') AS currency,
        map(map_keys(texts), [[coalesce(try_cast(t AS DOUBLE), 0) FOR t IN parts] FOR parts IN map_values(texts)])
            AS numbers
    FROM {{social_records}}
    WHERE report <> 'spend'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY report) AND reject_reason IS NULL
)
SELECT
    report_id,
    report AS breakdown,
    event_date,
    ad_id,
    coalesce(nullif(body ->> 'ad_name', ''), listed.name) AS ad_name,
    body ->> 'adset_id' AS adset_id,
    body ->> 'adset_name' AS adset_name,
    body ->> 'campaign_id' AS campaign_id,
    body ->> 'campaign_name' AS campaign_name,
    trunc(numbers['impressions'][1])::BIGINT AS impressions,
    trunc(numbers['reach'][1])::BIGINT AS reach,
    numbers['frequency'][1] AS frequency,
    trunc(numbers['clicks'][1])::BIGINT AS clicks,
    trunc(numbers['inline_link_clicks'][1])::BIGINT AS inline_link_clicks,
    numbers['spend'][1] AS spend_original,
    numbers['spend'][1] * if(currency = 'KRW', 1, 1350) AS spend_krw,
    currency,
    numbers['cpc'][1] AS cpc,
    numbers['cpm'][1] AS cpm,
    numbers['ctr'][1] AS ctr,
    trunc(numbers['meta_purchases'][1])::BIGINT AS meta_purchases,
    numbers['meta_purchase_value'][1] * if(currency = 'KRW', 1, 1350) AS meta_purchase_value,
    trunc(numbers['meta_add_to_cart'][1])::BIGINT AS meta_add_to_cart,
    trunc(numbers['meta_initiate_checkout'][1])::BIGINT AS meta_initiate_checkout,
    trunc(numbers['meta_view_content'][1])::BIGINT AS meta_view_content,
    coalesce(list_sum([trunc(n) FOR n IN numbers['video_p25']]), 0)::BIGINT AS video_p25,
    coalesce(list_sum([trunc(n) FOR n IN numbers['video_p50']]), 0)::BIGINT AS video_p50,
    coalesce(list_sum([trunc(n) FOR n IN numbers['video_p75']]), 0)::BIGINT AS video_p75,
    coalesce(list_sum([trunc(n) FOR n IN numbers['video_p100']]), 0)::BIGINT AS video_p100,
    coalesce(list_sum([trunc(n) FOR n IN numbers['video_avg_watch_sec']]), 0)::BIGINT AS video_avg_watch_sec,
    body ->> 'age' AS age_bracket,
    body ->> 'gender' AS gender,
    body ->> 'publisher_platform' AS publisher_platform,
    body ->> 'platform_position' AS platform_position,
    body ->> 'region' AS region,
    body ->> 'country' AS country
FROM latest LEFT JOIN (SELECT DISTINCT id, name FROM social_ads) listed ON id = ad_id
