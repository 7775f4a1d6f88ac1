-- Every keyword and theme pattern tried on every market ad.
WITH rules AS (
    SELECT 'keyword' AS rule_kind, trim(lower(name), ' ') AS pattern
    FROM search_entities WHERE entity_type = 'keyword' AND pattern <> ''
    UNION
    SELECT 'appeal', pattern FROM lookup_rules WHERE rule_set = 'market_appeal'
),
copies AS (
    SELECT *, lower(coalesce(body_text, '')) AS body FROM market_ads WHERE ad_id IS NOT NULL
)
SELECT
    rule_kind,
    pattern,
    count(DISTINCT ad_id) AS ads,
    count(DISTINCT nullif(page_name, '')) AS advertisers,
    count(DISTINCT ad_id) FILTER (is_active) AS active_ads,
    count(DISTINCT ad_id) FILTER (is_active AND running_days >= 30) AS winner_ads,
    max(running_days) AS longest_running_days
FROM rules LEFT JOIN copies ON if(rule_kind = 'appeal', regexp_matches(body, pattern), contains(body, pattern))
GROUP BY ALL
