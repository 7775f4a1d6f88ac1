-- The spend table after the landed reports are applied, without the load time.
WITH newest AS (
    SELECT *, ['purchase', 'omni_purchase', 'offsite_conversion.fb_pixel_purchase'] AS purchase_types
    FROM {{social_records}}
    WHERE report = 'spend' AND reject_reason IS NULL
    QUALIFY rank() OVER (PARTITION BY event_date, ad_id ORDER BY fetched_at DESC, report_id DESC) = 1
),
loaded AS (
    SELECT
        event_date,
        'meta' AS platform,
        ad_id,
        coalesce(body ->> 'account_id', '') AS account_id,
        coalesce(body ->> 'account_name', '') AS account_name,
        coalesce(body ->> 'campaign_id', '') AS campaign_id,
        coalesce(body ->> 'campaign_name', '') AS campaign_name,
        coalesce(body ->> 'adset_id', '') AS adset_id,
        coalesce(body ->> 'adset_name', '') AS adset_name,
        coalesce(body ->> 'ad_name', '') AS ad_name,
        coalesce(nullif(utm_source, ''), 'facebook') AS utm_source,
        coalesce(nullif(utm_medium, ''), 'cpc') AS utm_medium,
        coalesce(nullif(utm_campaign, ''), campaign_name) AS utm_campaign,
        coalesce(trunc(try_cast(texts['impressions'][1] AS DOUBLE)), 0)::BIGINT AS impressions,
        coalesce(trunc(try_cast(texts['clicks'][1] AS DOUBLE)), 0)::BIGINT AS clicks,
        coalesce(try_cast(texts['spend'][1] AS DECIMAL(38, 9)), 0) AS spend_krw,
        spend_krw AS spend_original,
        'KRW' AS currency,
        coalesce(list_sum([
            trunc(a.value::DOUBLE) FOR a IN actions
            IF a.action_type IN purchase_types AND regexp_full_match(a.value, '-?[0-9]+(\.[0-9]+)?')
        ]), 0)::BIGINT AS platform_conversions,
        coalesce(list_sum([
            a.value::DECIMAL(38, 9) FOR a IN action_values
            IF a.action_type IN purchase_types AND regexp_full_match(a.value, '-?[0-9]+(\.[0-9]+)?')
        ]), 0) AS platform_revenue
    FROM newest LEFT JOIN {{ad_utm_map}} USING (ad_id)
)
FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at) FROM ad_spend ANTI JOIN loaded USING (event_date, platform, ad_id)
