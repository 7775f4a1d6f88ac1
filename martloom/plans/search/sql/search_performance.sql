-- Ninety days of search results beside paid-search traffic.
WITH results AS (
    SELECT
        event_date, brand, customer_id, campaign_id, campaign_name, campaign_type,
        coalesce(adgroup_id, '') AS adgroup_id,
        coalesce(adgroup_name, '') AS adgroup_name,
        coalesce(keyword_id, '') AS keyword_id,
        coalesce(keyword, '') AS keyword,
        coalesce(keyword_status, '') AS keyword_status,
        bid_amt,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost_krw) AS cost_krw,
        sum(conversions)::BIGINT AS conversions,
        sum(conversion_value) AS revenue,
        avg(avg_rank) AS avg_rank
    FROM search_stats
    WHERE event_date BETWEEN '2025-04-02' AND '2025-07-01'
    GROUP BY ALL
),
site AS (
    SELECT
        event_date AS day, campaign,
        sum(sessions)::BIGINT AS ga_sessions,
        sum(purchases)::BIGINT AS ga_purchases,
        sum(revenue) AS ga_revenue
    FROM {{channel_deep}}
    WHERE source = 'naver' AND medium IN ('cpc', 'paid', 'search')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (day, campaign),
    clicks * 100 / nullif(impressions, 0) AS ctr_pct,
    cost_krw / nullif(clicks, 0) AS cpc_krw,
    cost_krw / nullif(conversions, 0) AS cpa_krw,
    revenue / nullif(cost_krw, 0) AS roas,
    ga_revenue / nullif(cost_krw, 0) AS ga_roas,
    ga_purchases * 100 / nullif(ga_sessions, 0) AS ga_session_cvr_pct,
    CASE
        WHEN roas >= 5 THEN 'WINNER' WHEN roas >= 2 THEN 'HEALTHY' WHEN roas >= 1 THEN 'BREAKEVEN'
        ELSE if(cost_krw > 0, 'LOSS', 'NO_SPEND')
    END AS performance_grade
FROM results LEFT JOIN site ON day = event_date AND campaign = lower(campaign_name)
