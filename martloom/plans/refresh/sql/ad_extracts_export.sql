-- The rows, date span, cost and images of each ad extract. Market winners have one row per market ad.
FROM (
    SELECT 'creative_catalog_load', count(*), NULL, NULL, NULL, count(image_url)
    FROM {{creative_catalog}}
    UNION ALL
    SELECT 'creative_performance', count(*), min(event_date), max(event_date), sum(spend_krw), 0
    FROM {{creative_performance}}
    UNION ALL
    SELECT 'creative_fatigue', count(*), NULL, NULL, sum(life_spend), 0
    FROM {{creative_fatigue}}
    UNION ALL
    SELECT 'creative_demographics', count(*), min(event_date), max(event_date), sum(spend_krw), 0
    FROM {{creative_demographics}}
    UNION ALL
    SELECT 'creative_placement', count(*), min(event_date), max(event_date), sum(spend_krw), 0
    FROM {{creative_placement}}
    UNION ALL
    SELECT 'landing_performance', count(*), min(event_date), max(event_date), NULL, 0
    FROM {{landing_performance}}
    UNION ALL
    SELECT 'market_winners', count(*), NULL, NULL, NULL, count(image_url)
    FROM market_ads
    UNION ALL
    SELECT 'appeal_gap', count(*), NULL, NULL, NULL, 0
    FROM {{appeal_gap}}
    UNION ALL
    SELECT 'search_performance', count(*), min(event_date), max(event_date), sum(cost_krw), 0
    FROM {{search_performance}}
    UNION ALL
    SELECT 'keyword_grades', count(*), NULL, NULL, sum(cost_30d), 0
    FROM {{keyword_grades}}
    UNION ALL
    SELECT 'search_weekly_insights', count(*), NULL, NULL, NULL, 0
    FROM {{search_weekly_insights}}
    UNION ALL
    SELECT 'search_brand_summary', count(*), min(event_date), max(event_date), sum(cost_krw), 0
    FROM {{search_brand_summary}}
    UNION ALL
    SELECT 'search_daily_comparison', count(*), min(event_date), max(event_date), sum(cost_krw), 0
    FROM {{search_daily_comparison}}
    UNION ALL
    SELECT 'search_campaign_type', count(*), min(event_date), max(event_date), sum(cost_krw), 0
    FROM {{search_campaign_type}}
    UNION ALL
    SELECT 'keyword_trend', count(*), min(event_date), max(event_date), sum(cost_krw), 0
    FROM {{keyword_trend}}
) extracts(extract_name, row_count, first_date, last_date, total_cost, image_rows)
