-- Keyword grades over the loaded statistics, beside those over the given ones.
WITH loaded AS (FROM {{search_stats_sync}}),
versions AS (
    SELECT *, true AS is_new FROM (WITH search_stats AS (FROM loaded) FROM {{keyword_grades}})
    UNION ALL
    SELECT *, false FROM {{keyword_grades}}
)
SELECT
    brand, campaign_type, campaign_name, adgroup_name, keyword,
    max(cost_30d) FILTER (is_new) AS cost_30d,
    max(revenue_30d) FILTER (is_new) AS revenue_30d,
    max(keyword_grade) FILTER (is_new) AS keyword_grade,
    max(recommended_action) FILTER (is_new) AS recommended_action,
    max(keyword_grade) FILTER (NOT is_new) AS previous_grade,
    count(DISTINCT keyword_grade) = count(*) AS grade_changed
FROM versions
GROUP BY ALL
