-- Traffic and sales per local weekday and hour.
SELECT
    (dayofweek(local_date) + 1)::INTEGER AS day_of_week_num,
    dayname(local_date) AS day_of_week,
    hour(event_time + INTERVAL 9 HOUR)::INTEGER AS hour_of_day,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT (user_pseudo_id, session_id)) FILTER (user_pseudo_id IS NOT NULL AND session_id IS NOT NULL)
        AS sessions,
    count(*) FILTER (event_name = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    round(coalesce(sum(revenue_usd) FILTER (event_name = 'purchase'), 0)::DECIMAL(30, 9), 2)::DOUBLE AS revenue,
    round((purchases * 100 / nullif(sessions, 0))::DECIMAL(30, 9), 3)::DOUBLE AS cvr_session_pct
FROM {{flatten_events}}
GROUP BY 1, 2, 3
