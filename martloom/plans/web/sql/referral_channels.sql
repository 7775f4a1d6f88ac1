-- Yesterday's traffic by referral channel.
WITH labelled AS (
    SELECT
        *,
        coalesce(
            (SELECT arg_min(label, rule_id) FROM lookup_rules
                WHERE rule_set = 'ai_referrer' AND contains(lower(page_referrer), pattern)),
            if(utm_medium = '(none)' AND page_referrer IS NULL, 'direct_or_dark_social', NULL),
            (SELECT arg_min(label, rule_id) FROM lookup_rules
                WHERE rule_set = 'messenger_referrer' AND contains(lower(page_referrer), pattern)),
            utm_source || ' / ' || coalesce(utm_medium, '(none)'),
            'unclassified'
        ) AS traffic_channel
    FROM {{flatten_events}}
    WHERE shard = '20250630'
)
SELECT
    event_date,
    traffic_channel,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT (user_pseudo_id, session_id)) FILTER (event_name = 'add_to_cart') AS add_to_cart_sessions,
    count(DISTINCT (user_pseudo_id, session_id)) FILTER (event_name = 'purchase') AS purchase_sessions,
    round((purchase_sessions * 100 / nullif(sessions, 0))::DECIMAL(30, 9), 2)::DOUBLE AS session_conversion_rate_pct
FROM labelled
GROUP BY 1, 2
