-- Daily totals per brand and campaign type.
WITH totals AS (
    SELECT
        event_date, brand, campaign_type,
        count(DISTINCT campaign_id) AS campaigns,
        count(DISTINCT adgroup_id) AS adgroups,
        count(DISTINCT keyword_id) AS keywords,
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
    *,
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    cost_krw / nullif(clicks, 0) AS cpc_krw,
    cost_krw / nullif(conversions, 0) AS cpa_krw,
    revenue / nullif(cost_krw, 0) AS roas
FROM totals
