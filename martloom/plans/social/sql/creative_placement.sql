-- Each ad's days by publisher and position.
WITH cells AS (
    SELECT
        event_date, ad_id, ad_name, campaign_name, adset_name,
        coalesce(publisher_platform, 'unknown') AS publisher_platform,
        coalesce(platform_position, 'unknown') AS platform_position,
        coalesce(publisher_platform, 'unknown') || ' - ' || coalesce(platform_position, 'unknown') AS placement,
        sum(impressions)::BIGINT AS impressions,
        sum(reach)::BIGINT AS reach,
        sum(clicks)::BIGINT AS clicks,
        sum(inline_link_clicks)::BIGINT AS link_clicks,
        sum(spend_krw) AS spend_krw,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue,
        sum(meta_add_to_cart)::BIGINT AS add_to_cart,
        sum(meta_initiate_checkout)::BIGINT AS initiate_checkout
    FROM ad_insights
    WHERE breakdown = 'placement'
    GROUP BY ALL
)
SELECT
    *,
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    purchases * 100 / nullif(clicks, 0) AS click_cvr_pct,
    revenue / nullif(spend_krw, 0) AS roas,
    link_clicks * 100 / nullif(impressions, 0) AS link_ctr_pct,
    spend_krw / nullif(clicks, 0) AS cpc_krw,
    spend_krw * 1000 / nullif(impressions, 0) AS cpm_krw,
    spend_krw / nullif(purchases, 0) AS cpa_krw
FROM cells
