-- The rows of each nightly mart.
SELECT table_name, 'OK' AS status, row_count
FROM (VALUES
    ('daily_kpi', (SELECT count(*) FROM {{daily_kpi}})),
    ('funnel_dropoff', (SELECT count(*) FROM {{funnel_dropoff}})),
    ('cohort_retention', (SELECT count(*) FROM {{cohort_retention}})),
    ('multi_touch_attribution', (SELECT count(*) FROM {{multi_touch_attribution}})),
    ('user_rfm', (SELECT count(*) FROM {{user_rfm}})),
    ('new_vs_returning', (SELECT count(*) FROM {{new_vs_returning}})),
    ('time_heatmap', (SELECT count(*) FROM {{time_heatmap}})),
    ('engagement_tiers', (SELECT count(*) FROM {{engagement_tiers}})),
    ('referral_channels', (SELECT count(*) FROM {{referral_channels}})),
    ('site_demographics', (SELECT count(*) FROM {{site_demographics}})),
    ('interest_affinity', (SELECT count(*) FROM {{interest_affinity}})),
    ('channel_deep', (SELECT count(*) FROM {{channel_deep}})),
    ('channel_with_spend', (SELECT count(*) FROM {{channel_with_spend}})),
    ('creative_placement', (SELECT count(*) FROM {{creative_placement}})),
    ('search_performance', (SELECT count(*) FROM {{search_performance}})),
    ('search_brand_summary', (SELECT count(*) FROM {{search_brand_summary}})),
    ('keyword_grades', (SELECT count(*) FROM {{keyword_grades}})),
    ('search_daily_comparison', (SELECT count(*) FROM {{search_daily_comparison}})),
    ('search_campaign_type', (SELECT count(*) FROM {{search_campaign_type}})),
    ('keyword_trend', (SELECT count(*) FROM {{keyword_trend}})),
    ('search_weekly_insights', (SELECT count(*) FROM {{search_weekly_insights}}))
) tables(table_name, row_count)
