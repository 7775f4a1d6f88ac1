-- The themes and format of each of the shop's ads.
SELECT
    ad_id,
    coalesce(list(DISTINCT label ORDER BY label) FILTER (label IS NOT NULL), []) AS appeal_tags,
    count(DISTINCT label)::INTEGER AS appeal_count,
    CASE WHEN video_id IS NOT NULL THEN 'video' WHEN image_url IS NOT NULL THEN 'image' ELSE 'other' END
        AS creative_type
FROM {{creative_catalog}}
LEFT JOIN lookup_rules ON rule_set = 'own_appeal' AND regexp_matches(lower(concat(body_text, ' ', title_text)), pattern)
GROUP BY ALL
