-- Each ad's days by age and gender.
WITH cells AS (
    SELECT
        event_date, ad_id, ad_name, campaign_name, adset_name,
        coalesce(age_bracket, 'unknown') AS age_bracket,
        coalesce(gender, 'unknown') AS gender,
        sum(impressions)::BIGINT AS impressions,
        sum(reach)::BIGINT AS reach,
        sum(clicks)::BIGINT AS clicks,
        sum(spend_krw) AS spend_krw,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue
    FROM ad_insights
    WHERE breakdown = 'demo' AND coalesce(age_bracket, gender) IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    purchases * 100 / nullif(clicks, 0) AS click_cvr_pct,
    revenue / nullif(spend_krw, 0) AS roas,
    spend_krw / nullif(clicks, 0) AS cpc_krw,
    spend_krw * 1000 / nullif(impressions, 0) AS cpm_krw,
    spend_krw / nullif(purchases, 0) AS cpa_krw
FROM cells
