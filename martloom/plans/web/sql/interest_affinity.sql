-- Thirty days of traffic and sales by interest.
SELECT
    event_date, interest_type, interest_value,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    round(coalesce(sum(revenue_krw) FILTER (event_name = 'purchase'), 0)::DECIMAL(30, 9), 2)::DOUBLE AS revenue,
    round((purchases * 100 / nullif(users, 0))::DECIMAL(30, 9), 3)::DOUBLE AS cvr_user_pct,
    round((revenue / nullif(purchases, 0))::DECIMAL(30, 9), 2)::DOUBLE AS aov
FROM (
    SELECT
        *,
        unnest(['affinity', 'in_market', 'life_event']) AS interest_type,
        unnest([affinity_category, in_market_segment, life_event]) AS interest_value
    FROM {{flatten_events}}
    WHERE shard BETWEEN '20250601' AND '20250630'
)
GROUP BY 1, 2, 3
