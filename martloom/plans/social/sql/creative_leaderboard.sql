-- Last week's best ads and all active ones.
WITH delivered AS (
    SELECT
        ad_id,
        sum(spend_krw) AS spend_krw,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue
    FROM ad_insights
    WHERE breakdown = 'base' AND event_date BETWEEN '2025-06-24' AND '2025-06-30'
    GROUP BY ALL
),
ranked AS (
    SELECT ad_id, (rank() OVER (ORDER BY revenue / spend_krw DESC, ad_id))::INTEGER AS roas_rank
    FROM delivered
    WHERE spend_krw > 0
    QUALIFY roas_rank <= 24
)
SELECT
    ad_id, ad_name, image_url, coalesce(effective_status = 'ACTIVE', false) AS is_active, roas_rank,
    coalesce(spend_krw, 0) AS spend_krw,
    coalesce(impressions, 0) AS impressions,
    coalesce(clicks, 0) AS clicks,
    coalesce(purchases, 0) AS purchases,
    coalesce(revenue, 0) AS revenue,
    coalesce(revenue / nullif(spend_krw, 0), 0) AS roas,
    coalesce(clicks * 100 / nullif(impressions, 0), 0) AS ctr_pct
FROM {{creative_catalog}} FULL JOIN (FROM delivered LEFT JOIN ranked USING (ad_id)) USING (ad_id)
WHERE effective_status = 'ACTIVE' OR roas_rank IS NOT NULL
