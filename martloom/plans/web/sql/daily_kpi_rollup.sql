-- The KPI mart summed per day over ninety days.
WITH totals AS (
    SELECT
        event_date,
        sum(sessions)::BIGINT AS sessions,
        sum(users)::BIGINT AS users,
        sum(pdp_views)::BIGINT AS pdp_views,
        sum(add_to_carts)::BIGINT AS add_to_carts,
        sum(checkouts)::BIGINT AS checkouts,
        sum(purchases)::BIGINT AS purchases,
        round(sum(revenue)::DECIMAL(30, 9), 2)::DOUBLE AS revenue,
        sum(units_sold)::BIGINT AS units_sold
    FROM {{daily_kpi}}
    WHERE event_date BETWEEN '2025-04-02' AND '2025-07-01'
    GROUP BY ALL
)
SELECT
    *,
    round((purchases * 100 / nullif(users, 0))::DECIMAL(30, 9), 3)::DOUBLE AS cvr_user_pct,
    round((revenue / nullif(purchases, 0))::DECIMAL(30, 9), 2)::DOUBLE AS aov,
    round(((checkouts - purchases) * 100 / nullif(checkouts, 0))::DECIMAL(30, 9), 1)::DOUBLE AS cart_abandonment_pct
FROM totals
