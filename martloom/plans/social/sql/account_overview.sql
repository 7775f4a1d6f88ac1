-- The social account last week against the week before.
WITH weeks AS (
    SELECT
        event_date >= '2025-06-24' AS is_current,
        [
            sum(spend_krw), sum(impressions), sum(meta_purchases),
            sum(clicks) * 100 / nullif(sum(impressions), 0), sum(meta_purchase_value) / nullif(sum(spend_krw), 0)
        ] AS amounts
    FROM ad_insights
    WHERE breakdown = 'base' AND event_date BETWEEN '2025-06-17' AND '2025-06-30'
    GROUP BY 1
),
figures AS (
    SELECT
        metric,
        coalesce((SELECT amounts FROM weeks WHERE is_current)[nth], 0) AS current_value,
        coalesce((SELECT amounts FROM weeks WHERE NOT is_current)[nth], 0) AS previous_value
    FROM unnest(['spend_krw', 'impressions', 'purchases', 'ctr_pct', 'roas']) WITH ORDINALITY metrics(metric, nth)
    UNION ALL
    SELECT 'total_ads', count(DISTINCT id), NULL FROM social_ads
    UNION ALL
    SELECT 'active_ads', count(DISTINCT id), NULL FROM social_ads WHERE effective_status = 'ACTIVE'
)
SELECT *, (current_value - previous_value) * 100 / nullif(previous_value, 0) AS change_pct FROM figures
