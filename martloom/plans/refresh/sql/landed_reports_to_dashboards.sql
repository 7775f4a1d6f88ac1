-- The rows and cost of the three loaded tables, and of every mart built on them.
WITH new_spend AS MATERIALIZED (FROM {{merged_ad_spend}}),
new_stats AS MATERIALIZED (FROM {{search_stats_sync}}),
new_insights AS MATERIALIZED (FROM {{merged_ad_insights}})
SELECT table_name, 'OK' AS status, row_count, total_cost
FROM (
    WITH ad_spend AS (FROM new_spend), search_stats AS (FROM new_stats), ad_insights AS (FROM new_insights)
    SELECT 'ad_spend', count(*), sum(spend_krw)::DOUBLE FROM ad_spend
    UNION ALL SELECT 'search_stats', count(*), sum(cost_krw) FROM search_stats
    UNION ALL SELECT 'ad_insights', count(*), sum(spend_krw) FILTER (breakdown = 'base') FROM ad_insights
    UNION ALL SELECT 'daily_kpi', count(*), NULL FROM {{daily_kpi}}
    UNION ALL SELECT 'funnel_dropoff', count(*), NULL FROM {{funnel_dropoff}}
    UNION ALL SELECT 'cohort_retention', count(*), NULL FROM {{cohort_retention}}
    UNION ALL SELECT 'multi_touch_attribution', count(*), NULL FROM {{multi_touch_attribution}}
    UNION ALL SELECT 'user_rfm', count(*), NULL FROM {{user_rfm}}
    UNION ALL SELECT 'new_vs_returning', count(*), NULL FROM {{new_vs_returning}}
    UNION ALL SELECT 'time_heatmap', count(*), NULL FROM {{time_heatmap}}
    UNION ALL SELECT 'engagement_tiers', count(*), NULL FROM {{engagement_tiers}}
    UNION ALL SELECT 'referral_channels', count(*), NULL FROM {{referral_channels}}
    UNION ALL SELECT 'site_demographics', count(*), NULL FROM {{site_demographics}}
    UNION ALL SELECT 'interest_affinity', count(*), NULL FROM {{interest_affinity}}
    UNION ALL SELECT 'channel_deep', count(*), NULL FROM {{channel_deep}}
    UNION ALL SELECT 'channel_with_spend', count(*), sum(spend_krw) FROM {{channel_with_spend}}
    UNION ALL SELECT 'creative_placement', count(*), sum(spend_krw) FROM {{creative_placement}}
    UNION ALL SELECT 'search_performance', count(*), sum(cost_krw) FROM {{search_performance}}
    UNION ALL SELECT 'search_brand_summary', count(*), sum(cost_krw) FROM {{search_brand_summary}}
    UNION ALL SELECT 'keyword_grades', count(*), sum(cost_30d) FROM {{keyword_grades}}
    UNION ALL SELECT 'search_daily_comparison', count(*), sum(cost_krw) FROM {{search_daily_comparison}}
    UNION ALL SELECT 'search_campaign_type', count(*), sum(cost_krw) FROM {{search_campaign_type}}
    UNION ALL SELECT 'keyword_trend', count(*), sum(cost_krw) FROM {{keyword_trend}}
    UNION ALL SELECT 'search_weekly_insights', count(*), NULL FROM {{search_weekly_insights}}
    UNION ALL SELECT 'creative_catalog_load', count(*), NULL FROM {{creative_catalog}}
    UNION ALL SELECT 'creative_performance', count(*), sum(spend_krw) FROM {{creative_performance}}
    UNION ALL SELECT 'appeal_performance', count(*), sum(spend_krw) FROM {{appeal_performance}}
    UNION ALL SELECT 'creative_fatigue', count(*), sum(life_spend) FROM {{creative_fatigue}}
    UNION ALL SELECT 'creative_demographics', count(*), sum(spend_krw) FROM {{creative_demographics}}
    UNION ALL SELECT 'creative_region', count(*), sum(spend_krw) FROM {{creative_region}}
    UNION ALL SELECT 'landing_performance', count(*), NULL FROM {{landing_performance}}
    UNION ALL SELECT 'image_download_queue', count(*), NULL FROM {{image_download_queue}}
    UNION ALL SELECT 'competitor_ads_load', count(*), NULL FROM {{competitor_ads_load}}
    UNION ALL SELECT 'discovered_ads_load', count(*), NULL FROM {{discovered_ads_load}}
    UNION ALL SELECT 'competitor_winners', count(*), NULL FROM {{competitor_winners}}
    UNION ALL SELECT 'market_winners', count(*), NULL FROM {{market_winners}}
    UNION ALL SELECT 'appeal_gap', count(*), NULL FROM {{appeal_gap}}
    UNION ALL SELECT 'landing_capture_queue', count(*), NULL FROM {{landing_capture_queue}}
) tables(table_name, row_count, total_cost)
