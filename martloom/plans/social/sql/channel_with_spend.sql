-- Ad spend against site results per day, platform and campaign.
WITH site AS (
    SELECT
        event_date,
        if(
            source IN ('meta_asc', 'meta', 'facebook', 'facebook.com', 'm.facebook.com'),
            'meta',
            coalesce(list_filter(['google', 'naver', 'kakao', 'tiktok'], lambda p: contains(source, p))[1], source)
        ) AS utm_source,
        campaign AS utm_campaign,
        sum(users)::BIGINT AS users,
        sum(sessions)::BIGINT AS sessions,
        sum(add_to_carts)::BIGINT AS add_to_carts,
        sum(checkouts)::BIGINT AS checkouts,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue) AS ga_revenue
    FROM {{channel_deep}}
    GROUP BY ALL
)
SELECT
    *,
    round((spend_krw / nullif(clicks, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpc,
    round((spend_krw * 1000 / nullif(impressions, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpm,
    round((clicks * 100 / nullif(impressions, 0))::DECIMAL(30, 9), 3)::DOUBLE AS ctr_pct,
    round((spend_krw / nullif(users, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cac_krw,
    round((spend_krw / nullif(purchases, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpa_krw,
    round((ga_revenue / nullif(spend_krw, 0))::DECIMAL(30, 9), 2)::DOUBLE AS roas,
    round((platform_revenue / nullif(spend_krw, 0))::DECIMAL(30, 9), 2)::DOUBLE AS platform_roas,
    round((purchases * 100 / nullif(clicks, 0))::DECIMAL(30, 9), 3)::DOUBLE AS click_to_purchase_pct,
    round((ga_revenue / nullif(users, 0))::DECIMAL(30, 9), 0)::DOUBLE AS ltv_estimate_krw
FROM {{campaign_spend}} FULL JOIN site USING (event_date, utm_source, utm_campaign)
