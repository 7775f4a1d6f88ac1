-- Likely causes of falling search revenue.
SELECT cause, NULL::VARCHAR AS subject, measure
FROM {{latest_search_day}}, LATERAL (VALUES
    ('DAILY_DROP', rev_dod, rev_dod < 0),
    ('WEEKLY_DROP', rev_wow, rev_wow < -10),
    ('COST_CUT', cost_dod, cost_dod < -10),
    ('COST_OUTRUNS_REVENUE', cost_dod, cost_dod > 10 AND cost_dod > rev_dod)
) causes(cause, measure, holds)
WHERE holds
UNION ALL
SELECT 'WASTED_SPEND', NULL, sum(cost_30d)
FROM {{keyword_grades}} WHERE cost_30d > 5000 AND roas < 1 HAVING count(*) > 0
UNION ALL
SELECT 'WORST_CAMPAIGN', worst_revenue_campaign, worst_revenue_delta
FROM {{search_weekly_insights}} WHERE worst_revenue_campaign <> ''
UNION ALL
SELECT 'DECLINING_CAMPAIGN', campaign_name, revenue_change_pct
FROM {{campaign_diagnosis}} JOIN {{campaign_rollup}} USING (campaign_name)
WHERE days >= 14 AND previous_revenue > 50000 AND revenue_change_pct < -20
