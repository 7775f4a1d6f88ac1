-- Keywords graded on thirty days.
WITH totals AS (
    SELECT
        brand, campaign_type, campaign_name, adgroup_name, keyword,
        min(nullif(keyword_id, '')) AS keyword_id,
        sum(impressions)::BIGINT AS impressions_30d,
        sum(clicks)::BIGINT AS clicks_30d,
        sum(cost_krw) AS cost_30d,
        sum(conversions)::BIGINT AS conversions_30d,
        sum(conversion_value) AS revenue_30d,
        avg(avg_rank) AS avg_rank_30d,
        count(DISTINCT event_date) AS active_days_30d
    FROM search_stats
    WHERE event_date BETWEEN '2025-06-01' AND '2025-07-01' AND keyword <> ''
    GROUP BY ALL
)
SELECT
    * EXCLUDE (dead),
    clicks_30d * 100 / nullif(impressions_30d, 0) AS ctr_pct,
    cost_30d / nullif(clicks_30d, 0) AS cpc_krw,
    cost_30d / nullif(conversions_30d, 0) AS cpa_krw,
    revenue_30d / nullif(cost_30d, 0) AS roas,
    CASE
        WHEN cost_30d = 0 THEN 'INACTIVE' WHEN roas >= 5 THEN 'STAR' WHEN roas >= 2 THEN 'HEALTHY'
        WHEN dead THEN 'DEAD' WHEN roas < 1 THEN 'LOSING' ELSE 'MONITORING'
    END AS keyword_grade,
    CASE
        WHEN roas >= 5 THEN 'RAISE_BID' WHEN dead THEN 'EXCLUDE' WHEN roas < 1 AND cost_30d >= 20000 THEN 'LOWER_BID'
        WHEN roas >= 2 THEN 'KEEP' ELSE 'WAIT'
    END AS recommended_action
FROM (SELECT *, cost_30d >= 50000 AND conversions_30d = 0 AS dead FROM totals)
