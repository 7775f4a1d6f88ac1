-- Ads, ad sets and the account in the mart's last two weeks.
WITH weeks AS (
    SELECT *, ['current', 'previous'][(max(event_date) OVER () - event_date) // 7 + 1] AS period
    FROM {{creative_performance}}
),
totals AS (
    SELECT
        level, entity_id, period,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(spend_krw), 0) AS spend_krw,
        coalesce(sum(meta_purchase_value), 0) AS meta_purchase_value,
        coalesce(sum(ga_sessions), 0)::BIGINT AS ga_sessions,
        coalesce(sum(ga_purchases), 0)::BIGINT AS ga_purchases,
        coalesce(sum(ga_revenue), 0) AS ga_revenue,
        max(reach) FILTER (level = 'ad') AS reach,
        coalesce(sum(frequency * impressions) / nullif(sum(impressions), 0), 0) AS frequency
    FROM weeks JOIN (SELECT DISTINCT id AS ad_id, adset_id FROM social_ads) USING (ad_id),
        LATERAL (VALUES ('ad', ad_id), ('adset', adset_id), ('account', 'all')) levels(level, entity_id)
    WHERE period IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    totals.*,
    coalesce(clicks * 100 / nullif(impressions, 0), 0) AS ctr_pct,
    coalesce(spend_krw / nullif(clicks, 0), 0) AS cpc,
    coalesce(ga_revenue / nullif(spend_krw, 0), 0) AS ga_roas,
    coalesce(meta_purchase_value / nullif(spend_krw, 0), 0) AS meta_roas,
    coalesce(ga_purchases * 100 / nullif(ga_sessions, 0), 0) AS ga_cvr_pct,
    spend_krw / nullif(ga_purchases, 0) AS ga_cac_krw,
    CASE WHEN period = 'current' THEN (spend_krw - earlier) * 100 / nullif(earlier, 0) END AS spend_change_pct,
    CASE WHEN period = 'current' THEN coalesce(earlier = 0 AND spend_krw <> 0, false) END AS spend_is_new
FROM totals
LEFT JOIN (SELECT level, entity_id, spend_krw AS earlier FROM totals WHERE period = 'previous') USING (level, entity_id)
