-- Shop KPIs per local day, channel, device and country.
WITH totals AS (
    SELECT
        local_date AS event_date, source, medium, campaign, device, country,
        count(DISTINCT user_pseudo_id) AS users,
        count(DISTINCT (user_pseudo_id, session_id)) FILTER (user_pseudo_id IS NOT NULL AND session_id IS NOT NULL)
            AS sessions,
        count(*) FILTER (event_name = 'view_item') AS pdp_views,
        count(*) FILTER (event_name = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(revenue_usd) FILTER (event_name = 'purchase'), 0) AS revenue,
        coalesce(sum(units) FILTER (event_name = 'purchase'), 0)::BIGINT AS units_sold
    FROM {{flatten_events}}
    GROUP BY ALL
)
SELECT
    * REPLACE (round(revenue::DECIMAL(30, 9), 2)::DOUBLE AS revenue),
    round((purchases * 100 / nullif(users, 0))::DECIMAL(30, 9), 3)::DOUBLE AS cvr_user_pct,
    round((revenue / nullif(purchases, 0))::DECIMAL(30, 9), 2)::DOUBLE AS aov,
    round(((1 - purchases / nullif(add_to_carts, 0)) * 100)::DECIMAL(30, 9), 2)::DOUBLE AS cart_abandonment_pct
FROM totals
