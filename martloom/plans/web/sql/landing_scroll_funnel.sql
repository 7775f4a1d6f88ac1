-- Last week's eight-step funnel of each landing page.
SELECT landing_url, step_number, step_name, sum(reached)::BIGINT AS step_count, sum(reached) * 100 / sum(sessions)
    AS pct_of_sessions
FROM {{landing_performance}}, LATERAL (VALUES
    (1, 'entry', sessions),
    (2, 'scroll_25', scroll_25_sessions),
    (3, 'scroll_50', scroll_50_sessions),
    (4, 'scroll_75', scroll_75_sessions),
    (5, 'scroll_90', scroll_90_sessions),
    (6, 'cart', add_to_carts),
    (7, 'checkout', checkouts),
    (8, 'purchase', purchases)
) steps(step_number, step_name, reached)
WHERE event_date >= '2025-06-24' AND landing_url <> ''
GROUP BY ALL
