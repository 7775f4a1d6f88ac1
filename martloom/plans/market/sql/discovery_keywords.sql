-- The ad-library search words.
WITH themes AS (
    SELECT tag
    FROM (SELECT ad_id, unnest(appeal_tags) AS tag FROM {{creative_appeal_tags}}) JOIN ad_insights USING (ad_id)
    WHERE breakdown = 'base' AND event_date BETWEEN '2025-06-01' AND '2025-07-01'
    GROUP BY tag
    ORDER BY sum(spend_krw) DESC, tag
    LIMIT 8
),
words AS (
    SELECT unnest(string_split(arg_min(label, rule_id), ',')) AS keyword, 'theme' AS origin
    FROM themes JOIN lookup_rules ON rule_set = 'keyword_rule' AND contains(tag, pattern)
    GROUP BY tag
    UNION ALL
    SELECT label, 'base' FROM lookup_rules WHERE rule_set = 'base_keyword'
)
SELECT keyword, bool_or(origin = 'base') AS is_base, bool_or(origin = 'theme') AS from_appeal
FROM words
GROUP BY keyword
