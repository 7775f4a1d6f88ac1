-- Ninety-day totals per campaign type.
WITH campaigns AS (
    SELECT
        campaign_type, campaign_name,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost_krw) AS cost_krw,
        sum(conversions)::BIGINT AS conversions,
        sum(conversion_value) AS revenue
    FROM search_stats
    WHERE event_date BETWEEN '2025-04-02' AND '2025-07-01'
    GROUP BY ALL
)
SELECT
    campaign_type,
    count(*) AS campaigns,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(cost_krw) AS cost_krw,
    sum(conversions)::BIGINT AS conversions,
    sum(revenue) AS revenue,
    coalesce(sum(clicks) * 100 / nullif(sum(impressions), 0), 0) AS ctr_pct,
    coalesce(sum(cost_krw) / nullif(sum(clicks), 0), 0) AS cpc_krw,
    coalesce(sum(revenue) / nullif(sum(cost_krw), 0), 0) AS roas,
    coalesce(list(campaign_name ORDER BY revenue DESC, campaign_name) FILTER (campaign_name <> ''), [])[:5]
        AS top_campaigns
FROM campaigns
GROUP BY ALL
