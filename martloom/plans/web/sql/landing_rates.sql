-- The landing mart's counts as rates.
SELECT
    event_date, landing_url, sessions,
    bounce_sessions * 100 / sessions AS bounce_rate_pct,
    quick_exit_sessions * 100 / sessions AS quick_exit_rate_pct,
    scroll_10_sessions * 100 / sessions AS reach_10_pct,
    scroll_25_sessions * 100 / sessions AS reach_25_pct,
    scroll_50_sessions * 100 / sessions AS reach_50_pct,
    scroll_75_sessions * 100 / sessions AS reach_75_pct,
    scroll_90_sessions * 100 / sessions AS reach_90_pct,
    scroll_100_sessions * 100 / sessions AS reach_100_pct,
    add_to_carts * 100 / sessions AS atc_rate_pct,
    checkouts * 100 / sessions AS checkout_rate_pct,
    purchases * 100 / nullif(add_to_carts, 0) AS cart_conversion_pct,
    revenue / sessions AS revenue_per_session,
    revenue / nullif(purchases, 0) AS aov
FROM {{landing_performance}}
