-- New against returning visitors over the last week, per measure.
WITH recent AS (
    SELECT * FROM {{new_vs_returning}} QUALIFY max(event_date) OVER () - event_date < 7
),
totals AS (
    SELECT
        metric,
        coalesce(sum(amounts[nth]) FILTER (user_type = 'new'), 0) AS new_value,
        coalesce(sum(amounts[nth]) FILTER (user_type = 'returning'), 0) AS returning_value
    FROM unnest(['users', 'sessions', 'pdp_views', 'add_to_carts', 'checkouts', 'purchases', 'revenue'])
        WITH ORDINALITY metrics(metric, nth)
    LEFT JOIN (
        SELECT user_type, [users, sessions, pdp_views, add_to_carts, checkouts, purchases, revenue] AS amounts FROM
            recent
    ) ON true
    GROUP BY ALL
)
SELECT
    *,
    if(returning_value > 0, new_value / returning_value, 0) AS ratio,
    CASE WHEN round(ratio, 9) >= 2 THEN 'NEW' WHEN ratio > 0 AND round(ratio, 9) <= 0.5 THEN 'RETURNING' ELSE 'NEITHER'
        END AS leader,
    returning_value * 100 / nullif(new_value + returning_value, 0) AS returning_share_pct,
    CASE
        WHEN metric <> 'users' OR returning_share_pct IS NULL THEN NULL
        WHEN returning_share_pct < 20 THEN 'LOW'
        WHEN returning_share_pct > 60 THEN 'HIGH'
        ELSE 'BALANCED'
    END AS share_band
FROM totals
