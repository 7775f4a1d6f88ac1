-- Scraped ads, graded and tagged.
WITH themes AS (
    SELECT ad_id, list(DISTINCT label ORDER BY label) AS labels
    FROM market_ads JOIN lookup_rules ON rule_set = 'market_appeal' AND regexp_matches(lower(body_text), pattern)
    GROUP BY ad_id
)
SELECT
    ad_id, page_name, search_keyword AS matched_keywords, running_days, is_active AS is_currently_active,
    snapshot_url, landing_url, body_text, platforms,
    coalesce(labels, []) AS appeal_tags,
    len(appeal_tags)::INTEGER AS appeal_count,
    coalesce(CASE is_active
        WHEN true THEN CASE
            WHEN running_days >= 60 THEN 'SUPER_WINNER'
            WHEN running_days >= 30 THEN 'WINNER'
            WHEN running_days >= 14 THEN 'GROWING'
            WHEN running_days >= 7 THEN 'TESTING'
        END
        WHEN false THEN CASE WHEN running_days < 7 THEN 'QUICK_KILL' WHEN running_days >= 14 THEN 'CONCLUDED' END
    END, 'UNKNOWN') AS winner_grade,
    CASE
        WHEN contains(platforms, 'instagram') THEN if(contains(platforms, 'facebook'), 'multi_platform',
            'instagram_only')
        ELSE if(contains(platforms, 'facebook'), 'facebook_only', 'other')
    END AS platform_strategy
FROM market_ads LEFT JOIN themes USING (ad_id)
