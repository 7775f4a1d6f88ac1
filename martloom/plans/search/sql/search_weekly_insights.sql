-- The latest week against the one before, and the campaigns that moved most.
WITH weeks AS (
    SELECT *, max(event_date) OVER () - event_date < 7 AS recent
    FROM search_stats
    QUALIFY max(event_date) OVER () - event_date < 14 AND coalesce(device, '') = ''
),
account AS (
    SELECT
        sum(cost_krw) FILTER (recent) AS recent_7d_cost,
        sum(cost_krw) FILTER (NOT recent) AS prev_7d_cost,
        sum(conversion_value) FILTER (recent) AS recent_7d_revenue,
        sum(conversion_value) FILTER (NOT recent) AS prev_7d_revenue,
        (sum(conversions) FILTER (recent))::BIGINT AS recent_7d_purchases,
        (sum(conversions) FILTER (NOT recent))::BIGINT AS prev_7d_purchases,
        (sum(impressions) FILTER (recent))::BIGINT AS recent_7d_impressions,
        (sum(impressions) FILTER (NOT recent))::BIGINT AS prev_7d_impressions,
        (sum(clicks) FILTER (recent))::BIGINT AS recent_7d_clicks,
        (sum(clicks) FILTER (NOT recent))::BIGINT AS prev_7d_clicks,
        recent_7d_revenue / nullif(recent_7d_cost, 0) AS recent_7d_roas,
        prev_7d_revenue / nullif(prev_7d_cost, 0) AS prev_7d_roas,
        round((recent_7d_revenue - prev_7d_revenue) * 100 / nullif(prev_7d_revenue, 0), 9) AS revenue_change,
        round((recent_7d_cost - prev_7d_cost) * 100 / nullif(prev_7d_cost, 0), 9) AS cost_change
    FROM weeks
),
campaigns AS (
    SELECT
        campaign_name,
        sum(if(recent, cost_krw, 0)) AS cost,
        sum(if(recent, 0, cost_krw)) AS earlier_cost,
        sum(if(recent, conversion_value, -conversion_value)) AS gain,
        round(((cost - earlier_cost) * 100 / nullif(earlier_cost, 0))::DECIMAL(30, 9), 1)::DOUBLE AS cost_move,
        sum(if(recent, conversion_value, 0)) / nullif(cost, 0) AS roas
    FROM weeks
    GROUP BY campaign_name, campaign_type
    HAVING cost > 0 OR earlier_cost > 0
),
movers AS (
    SELECT
        first(campaign_name ORDER BY gain DESC, campaign_name) FILTER (gain IS NOT NULL) AS top_revenue_campaign,
        max(gain) AS top_revenue_delta,
        first(campaign_name ORDER BY gain ASC, campaign_name) FILTER (gain IS NOT NULL) AS worst_revenue_campaign,
        min(gain) AS worst_revenue_delta,
        first(campaign_name ORDER BY cost_move DESC, campaign_name) FILTER (cost_move IS NOT NULL)
            AS top_cost_increase_campaign,
        max(cost_move) AS top_cost_increase_pct,
        first(campaign_name ORDER BY cost_move ASC, campaign_name) FILTER (cost_move IS NOT NULL)
            AS top_cost_decrease_campaign,
        min(cost_move) AS top_cost_decrease_pct,
        first(campaign_name ORDER BY roas DESC, campaign_name) FILTER (roas IS NOT NULL) AS best_roas_campaign,
        max(roas) AS best_roas_value
    FROM campaigns
)
SELECT
    (SELECT max(event_date) FROM search_stats) AS report_date,
    account.* EXCLUDE (revenue_change, cost_change),
    round(revenue_change::DECIMAL(30, 9), 1)::DOUBLE AS revenue_change_pct,
    round(cost_change::DECIMAL(30, 9), 1)::DOUBLE AS cost_change_pct,
    round(((recent_7d_roas - prev_7d_roas) * 100 / nullif(prev_7d_roas, 0))::DECIMAL(30, 9), 1)::DOUBLE
        AS roas_change_pct,
    movers.*,
    CASE WHEN revenue_change <= -15 THEN 'AT_RISK' WHEN revenue_change >= 15 THEN 'GROWING' ELSE 'STABLE' END
        AS overall_status,
    CASE
        WHEN overall_status = 'AT_RISK' AND cost_change >= 0 THEN 'PRUNE_KEYWORDS'
        WHEN overall_status = 'AT_RISK' AND cost_change < 0 THEN 'RESTORE_BUDGET'
        WHEN overall_status = 'GROWING' THEN 'KEEP_STRATEGY'
        ELSE 'MONITOR'
    END AS action_recommendation
FROM account POSITIONAL JOIN movers
