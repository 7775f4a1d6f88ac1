-- Daily delivery and return per theme and format.
WITH themes AS (
    SELECT
        event_date, appeal_tag, creative_type,
        count(DISTINCT ad_id) AS creative_count,
        sum(impressions)::BIGINT AS impressions,
        sum(spend_krw) AS spend_krw,
        sum(clicks)::BIGINT AS clicks,
        sum(meta_purchases)::BIGINT AS meta_purchases,
        sum(meta_purchase_value) AS meta_purchase_value,
        sum(ga_sessions)::BIGINT AS ga_sessions,
        sum(ga_add_to_cart)::BIGINT AS ga_add_to_cart,
        sum(ga_purchases)::BIGINT AS ga_purchases,
        sum(ga_revenue) AS ga_revenue
    FROM {{creative_performance}}
    JOIN (SELECT *, unnest(if(appeal_count = 0, ['미분류'], appeal_tags)) AS appeal_tag FROM {{creative_appeal_tags}})
        USING (ad_id)
    GROUP BY ALL
)
SELECT
    *,
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    spend_krw / nullif(clicks, 0) AS cpc_krw,
    spend_krw * 1000 / nullif(impressions, 0) AS cpm_krw,
    meta_purchase_value / nullif(spend_krw, 0) AS meta_roas,
    ga_revenue / nullif(spend_krw, 0) AS ga_roas,
    ga_purchases * 100 / nullif(ga_sessions, 0) AS ga_cvr_pct,
    spend_krw / nullif(ga_purchases, 0) AS ga_cac_krw
FROM themes
