-- Daily delivery of each ad beside its visitors' activity.
WITH delivery AS (
    SELECT
        event_date, ad_id, ad_name, campaign_name, adset_name,
        sum(impressions)::BIGINT AS impressions,
        sum(reach)::BIGINT AS reach,
        sum(clicks)::BIGINT AS clicks,
        sum(spend_krw) AS spend_krw,
        sum(meta_purchases)::BIGINT AS meta_purchases,
        sum(meta_purchase_value) AS meta_purchase_value,
        avg(frequency) AS frequency
    FROM ad_insights
    WHERE breakdown = 'base' AND event_date BETWEEN '2025-05-02' AND '2025-07-01'
    GROUP BY ALL
),
visits AS (
    SELECT
        event_date, utm_content AS ad_id, user_pseudo_id, session_id,
        list(event_name) AS happened,
        sum(engagement_time_msec) / 1000 AS seconds,
        max(percent_scrolled) AS depth,
        sum(revenue_krw) FILTER (event_name = 'purchase') AS paid
    FROM {{flatten_events}}
    WHERE shard BETWEEN '20250502' AND '20250630' AND utm_content <> ''
        AND lower(utm_source) IN ('meta_asc', 'meta', 'facebook', 'fb', 'ig', 'instagram')
    GROUP BY ALL
),
site AS (
    SELECT
        event_date, ad_id,
        count(DISTINCT user_pseudo_id) AS ga_users,
        count(DISTINCT session_id) AS ga_sessions,
        round(avg(seconds)::DECIMAL(30, 9), 1)::DOUBLE AS ga_avg_engagement_sec,
        round(avg(depth)::DECIMAL(30, 9), 1)::DOUBLE AS ga_avg_scroll_depth_pct,
        count(*) FILTER ('view_item' IN happened) AS ga_pdp_views,
        count(*) FILTER ('add_to_cart' IN happened) AS ga_add_to_cart,
        count(*) FILTER ('login' IN happened) AS ga_logins,
        count(*) FILTER ('sign_up' IN happened) AS ga_signups,
        count(*) FILTER ('begin_checkout' IN happened) AS ga_checkouts,
        count(*) FILTER ('purchase' IN happened) AS ga_purchases,
        coalesce(sum(paid), 0) AS ga_revenue
    FROM visits
    GROUP BY ALL
)
SELECT
    delivery.*,
    spend_krw / nullif(clicks, 0) AS cpc,
    spend_krw * 1000 / nullif(impressions, 0) AS cpm,
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    meta_purchase_value / nullif(spend_krw, 0) AS meta_roas,
    site.* EXCLUDE (event_date, ad_id),
    ga_purchases * 100 / nullif(ga_sessions, 0) AS ga_session_cvr_pct,
    round((spend_krw / nullif(ga_purchases, 0))::DECIMAL(30, 9), 0)::DOUBLE AS ga_cac_krw,
    round((ga_revenue / nullif(spend_krw, 0))::DECIMAL(30, 9), 3)::DOUBLE AS ga_roas
FROM delivery LEFT JOIN site USING (event_date, ad_id)
