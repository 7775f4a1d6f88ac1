-- The channel mart per campaign, per source and in total.
WITH totals AS (
    SELECT
        CASE grouping(utm_source, utm_campaign) WHEN 0 THEN 'campaign' WHEN 1 THEN 'source' ELSE 'total' END AS level,
        utm_source,
        utm_campaign,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(spend_krw), 0) AS spend_krw,
        coalesce(sum(platform_revenue), 0) AS platform_revenue,
        coalesce(sum(users), 0)::BIGINT AS users,
        coalesce(sum(sessions), 0)::BIGINT AS sessions,
        coalesce(sum(add_to_carts), 0)::BIGINT AS add_to_carts,
        coalesce(sum(purchases), 0)::BIGINT AS purchases,
        coalesce(sum(ga_revenue), 0) AS ga_revenue
    FROM {{channel_with_spend}}
    GROUP BY ROLLUP (utm_source, utm_campaign)
    HAVING count(*) > 0
)
SELECT
    *,
    if(clicks > 0, spend_krw / clicks, 0) AS cpc,
    if(impressions > 0, spend_krw * 1000 / impressions, 0) AS cpm,
    if(impressions > 0, clicks * 100 / impressions, 0) AS ctr_pct,
    if(users > 0, spend_krw / users, 0) AS cac_krw,
    if(purchases > 0, spend_krw / purchases, 0) AS cpa_krw,
    if(spend_krw > 0, ga_revenue / spend_krw, 0) AS roas,
    if(spend_krw > 0, platform_revenue / spend_krw, 0) AS platform_roas,
    if(purchases > 0, ga_revenue / purchases, 0) AS aov,
    if(sessions > 0, purchases * 100 / sessions, 0) AS session_cvr_pct,
    if(add_to_carts > 0, (add_to_carts - purchases) * 100 / add_to_carts, 0) AS cart_abandonment_pct,
    if(users > 0, ga_revenue / users, 0) AS ltv_estimate_krw
FROM totals
