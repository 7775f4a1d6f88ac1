-- A one-row briefing on the search account.
WITH days AS (
    SELECT *, (rank() OVER (ORDER BY event_date DESC) - 1) // 7 AS week FROM {{search_daily_comparison}}
),
totals AS (
    SELECT
        max(event_date) AS latest_date,
        last(cost_krw ORDER BY event_date) AS latest_cost,
        last(revenue ORDER BY event_date) AS latest_revenue,
        last(alert_status ORDER BY event_date) AS alert_status,
        coalesce(sum(cost_krw) FILTER (week = 0), 0) AS week_cost,
        coalesce(sum(revenue) FILTER (week = 0), 0) AS week_revenue,
        coalesce(sum(purchases) FILTER (week = 0), 0)::BIGINT AS week_purchases,
        sum(cost_krw) FILTER (week = 1) AS earlier_cost,
        sum(revenue) FILTER (week = 1) AS earlier_revenue
    FROM days
),
keywords AS (FROM {{keyword_grades}})
SELECT
    totals.* EXCLUDE (earlier_cost, earlier_revenue),
    coalesce(week_revenue / nullif(week_cost, 0), 0) AS week_roas,
    coalesce(earlier_revenue / nullif(earlier_cost, 0), 0) AS previous_roas,
    coalesce((week_revenue - earlier_revenue) * 100 / nullif(earlier_revenue, 0), 0) AS revenue_change_pct,
    coalesce((week_cost - earlier_cost) * 100 / nullif(earlier_cost, 0), 0) AS cost_change_pct,
    CASE WHEN revenue_change_pct > 10 THEN 'GROWTH' WHEN revenue_change_pct < -10 THEN 'WARNING' ELSE 'STABLE' END
        AS revenue_status,
    CASE WHEN week_roas >= 3 THEN 'STRONG' WHEN week_roas >= 2 THEN 'FAIR' ELSE 'WEAK' END AS roas_band,
    (SELECT count(*) FROM keywords WHERE cost_30d > 3000 AND roas < 1) AS dead_keywords,
    (SELECT count(*) FROM keywords WHERE roas >= 5) AS star_keywords,
    leaders.*
FROM totals POSITIONAL JOIN (SELECT top_revenue_campaign, best_roas_campaign FROM {{search_weekly_insights}}) leaders
