-- Ninety-day totals per campaign and overall.
WITH totals AS (
    SELECT
        if(grouping(campaign_name) = 0, 'campaign', 'overall') AS level,
        campaign_name,
        if(grouping(campaign_name) = 0, min(campaign_type), NULL) AS campaign_type,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost_krw) AS cost_krw,
        sum(conversions)::BIGINT AS conversions,
        sum(conversion_value) AS revenue,
        count(DISTINCT event_date) AS days
    FROM search_stats
    WHERE event_date BETWEEN '2025-04-02' AND '2025-07-01' AND campaign_name <> ''
    GROUP BY ROLLUP (campaign_name)
    HAVING count(*) > 0
)
SELECT
    *,
    coalesce(clicks * 100 / nullif(impressions, 0), 0) AS ctr_pct,
    coalesce(cost_krw / nullif(clicks, 0), 0) AS cpc_krw,
    coalesce(conversions * 100 / nullif(clicks, 0), 0) AS cvr_pct,
    coalesce(cost_krw / nullif(conversions, 0), 0) AS cpa_krw,
    coalesce(revenue / nullif(cost_krw, 0), 0) AS roas
FROM totals
