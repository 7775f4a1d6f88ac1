-- Recommended social-ad actions.
WITH segments AS (FROM {{segment_ranking}})
SELECT 'EXCLUDE_PLACEMENT' AS action, segment AS subject, 0 AS severity, spend_krw, roas
FROM segments WHERE dimension = 'placement' AND spend_krw >= 5000 AND roas < 0.2 AND purchases = 0
UNION ALL
SELECT 'RAISE_PLACEMENT', segment, 3, spend_krw, roas
FROM segments WHERE dimension = 'placement' AND spend_krw >= 100000 AND roas >= 0.5 AND purchases >= 3
UNION ALL
SELECT 'WIDEN_AGE', segment, 3, spend_krw, roas
FROM segments WHERE dimension = 'age' AND spend_krw >= 10000 AND roas >= 0.8
UNION ALL
SELECT 'REPLACE_AD', ad_id, 0, NULL, NULL
FROM {{creative_fatigue}} WHERE signal_count >= 3
UNION ALL
SELECT 'CHECK_LANDING', ad_id, 1, spend_krw, roas
FROM {{creative_leaderboard}} WHERE is_active AND spend_krw >= 100000 AND roas < 1 AND ctr_pct >= 3
UNION ALL (
    SELECT 'EXTEND_APPEAL', appeal_tag, 2, sum(spend_krw), sum(meta_purchase_value) / sum(spend_krw) AS roas
    FROM {{appeal_performance}}
    WHERE event_date BETWEEN '2025-06-24' AND '2025-07-01' AND appeal_tag <> '미분류'
    GROUP BY appeal_tag
    HAVING sum(spend_krw) >= 50000 AND sum(meta_purchases) >= 2
    ORDER BY roas DESC, appeal_tag
    LIMIT 1
)
