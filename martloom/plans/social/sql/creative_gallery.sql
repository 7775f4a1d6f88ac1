-- Every listed ad's latest week, and its changes from the week before.
WITH weeks AS (
    SELECT
        ad_id,
        weeks_back,
        sum(spend_krw) AS spend_krw,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(ga_sessions)::BIGINT AS sessions,
        sum(ga_add_to_cart)::BIGINT AS add_to_carts,
        sum(ga_checkouts)::BIGINT AS checkouts,
        sum(ga_purchases)::BIGINT AS purchases,
        sum(ga_revenue) AS revenue,
        sum(clicks) * 100 / nullif(sum(impressions), 0) AS ctr_pct,
        sum(spend_krw) / nullif(sum(clicks), 0) AS cpc,
        sum(spend_krw) * 1000 / nullif(sum(impressions), 0) AS cpm,
        sum(ga_revenue) / nullif(sum(spend_krw), 0) AS roas,
        avg(coalesce(ga_avg_engagement_sec, 0)) AS avg_engagement_sec,
        max(reach) AS reach,
        sum(frequency * impressions) / nullif(sum(impressions), 0) AS frequency
    FROM (SELECT *, (max(event_date) OVER () - event_date) // 7 AS weeks_back FROM {{creative_performance}})
    GROUP BY ALL
)
SELECT
    ad_id, ad_name, campaign_name, adset_name, effective_status, image_url,
    coalesce(c.spend_krw, 0) AS spend_krw,
    coalesce(c.impressions, 0) AS impressions,
    coalesce(c.clicks, 0) AS clicks,
    coalesce(c.sessions, 0) AS sessions,
    coalesce(c.add_to_carts, 0) AS add_to_carts,
    coalesce(c.checkouts, 0) AS checkouts,
    coalesce(c.purchases, 0) AS purchases,
    coalesce(c.revenue, 0) AS revenue,
    coalesce(c.ctr_pct, 0) AS ctr_pct,
    coalesce(c.cpc, 0) AS cpc,
    coalesce(c.cpm, 0) AS cpm,
    coalesce(c.roas, 0) AS roas,
    coalesce(c.avg_engagement_sec, 0) AS avg_engagement_sec,
    coalesce(c.reach, 0) AS reach,
    coalesce(c.frequency, 0) AS frequency,
    (coalesce(c.spend_krw, 0) - p.spend_krw) * 100 / nullif(p.spend_krw, 0) AS spend_change_pct,
    (coalesce(c.impressions, 0) - p.impressions) * 100 / nullif(p.impressions, 0) AS impressions_change_pct,
    (coalesce(c.ctr_pct, 0) - p.ctr_pct) * 100 / nullif(p.ctr_pct, 0) AS ctr_change_pct,
    (coalesce(c.cpc, 0) - p.cpc) * 100 / nullif(p.cpc, 0) AS cpc_change_pct,
    (coalesce(c.purchases, 0) - p.purchases) * 100 / nullif(p.purchases, 0) AS purchases_change_pct,
    (coalesce(c.roas, 0) - p.roas) * 100 / nullif(p.roas, 0) AS roas_change_pct
FROM {{creative_catalog}}
LEFT JOIN (FROM weeks WHERE weeks_back = 0) c USING (ad_id)
LEFT JOIN (FROM weeks WHERE weeks_back = 1) p USING (ad_id)
