-- Next week's search-ad actions.
WITH graded AS (FROM {{keyword_grades}}),
types AS (
    SELECT campaign_type, coalesce(sum(revenue) / nullif(sum(cost_krw), 0), 0) AS roas
    FROM {{search_campaign_type}}
    WHERE campaign_type <> ''
    GROUP BY ALL
)
SELECT 'DROP_DEAD' AS action, 'HIGH' AS priority, NULL::VARCHAR AS subject, count(*) AS keywords, sum(cost_30d)
    AS measure
FROM graded WHERE cost_30d > 3000 AND roas < 1 HAVING count(*) > 0
UNION ALL
SELECT 'LOWER_LOSING', 'MEDIUM', NULL, count(*), sum(cost_30d)
FROM graded WHERE cost_30d > 3000 AND roas >= 1 AND roas < 2 HAVING count(*) > 0
UNION ALL
SELECT 'SCALE_STARS', 'HIGH', NULL, count(*), sum(revenue_30d)
FROM graded WHERE roas >= 5 AND conversions_30d >= 2 HAVING count(*) > 0
UNION ALL
SELECT 'DEFEND_ROAS', 'HIGH', NULL, NULL, roas
FROM {{latest_search_day}} WHERE roas > 0 AND roas < 2
UNION ALL
SELECT 'CHECK_COST_SPIKE', 'MEDIUM', top_cost_increase_campaign, NULL, top_cost_increase_pct
FROM {{search_weekly_insights}} WHERE top_cost_increase_pct > 30
UNION ALL
SELECT 'SHIFT_TYPE_BUDGET', 'MEDIUM', campaign_type, NULL, roas
FROM types
WINDOW best_first AS (ORDER BY roas DESC, campaign_type)
QUALIFY rank() OVER best_first = 1 AND round(roas - 1.3 * lead(roas) OVER best_first, 9) > 0
