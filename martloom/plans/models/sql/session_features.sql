-- One labelled feature row per session.
SELECT
    user_pseudo_id,
    session_id,
    min(e.event_date) AS event_date,
    min(device_category) AS device_category,
    if(min(e.event_date) = min(first_touch_time)::DATE, 1, 0) AS is_new_user,
    count(*) FILTER (event_name = 'page_view') AS pageviews,
    count(*) FILTER (event_name = 'add_to_cart') AS add_to_cart_events,
    sum(engagement_time_msec) / 1000 AS engagement_seconds,
    max(if(event_name = 'purchase', 1, 0)) AS is_purchase
FROM {{site_events}} e
GROUP BY ALL
