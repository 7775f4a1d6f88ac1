-- Thirty days of traffic and sales by age, gender, place and device.
WITH totals AS (
    SELECT
        event_date, age_bracket, gender, country, region, device AS device_category,
        count(DISTINCT user_pseudo_id) AS users,
        count(DISTINCT session_id) AS sessions,
        count(*) FILTER (event_name = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(revenue_krw) FILTER (event_name = 'purchase'), 0) AS revenue
    FROM {{flatten_events}}
    WHERE shard BETWEEN '20250601' AND '20250630'
    GROUP BY ALL
)
SELECT
    * REPLACE (round(revenue::DECIMAL(30, 9), 2)::DOUBLE AS revenue),
    round((purchases * 100 / nullif(users, 0))::DECIMAL(30, 9), 3)::DOUBLE AS cvr_user_pct,
    round((revenue / nullif(purchases, 0))::DECIMAL(30, 9), 2)::DOUBLE AS aov
FROM totals
