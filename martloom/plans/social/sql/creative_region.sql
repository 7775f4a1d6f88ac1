-- Each ad's days by region.
WITH cells AS (
    SELECT
        event_date, ad_id, ad_name, campaign_name, adset_name,
        coalesce(region, 'unknown') AS region,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(spend_krw) AS spend_krw,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue
    FROM ad_insights
    WHERE breakdown = 'region'
    GROUP BY ALL
)
SELECT
    *,
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    purchases * 100 / nullif(clicks, 0) AS click_cvr_pct,
    revenue / nullif(spend_krw, 0) AS roas
FROM cells
