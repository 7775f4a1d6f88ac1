-- Competitors' ads, graded and tagged.
SELECT
    hit_id, competitor_name, ad_id, page_name, running_days, is_currently_active, body_text, title_text, platforms,
    CASE
        WHEN NOT is_currently_active THEN if(running_days < 7, 'QUICK_KILL', 'MONITORING')
        WHEN running_days >= 60 THEN 'SUPER_WINNER'
        WHEN running_days >= 30 THEN 'WINNER'
        WHEN running_days >= 14 THEN 'GROWING'
        ELSE 'MONITORING'
    END AS winner_grade,
    coalesce(list(DISTINCT label ORDER BY label) FILTER (label IS NOT NULL), []) AS appeal_tags,
    count(DISTINCT label)::INTEGER AS appeal_count
FROM {{competitor_ads_load}}
LEFT JOIN lookup_rules
    ON rule_set = 'competitor_appeal' AND regexp_matches(lower(body_text || ' ' || title_text), pattern)
GROUP BY ALL
