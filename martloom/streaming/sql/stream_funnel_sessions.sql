-- Each session's progress once all events have arrived.
WITH firsts AS (
    SELECT
        local_date AS event_date, user_pseudo_id, session_id,
        min(event_time) FILTER (event_name = 'view_item') AS viewed_at,
        min(event_time) FILTER (event_name = 'add_to_cart') AS carted_at,
        min(event_time) FILTER (event_name = 'begin_checkout') AS checkout_at,
        min(event_time) FILTER (event_name = 'purchase') AS purchased_at
    FROM {{site_events}}
    WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
        AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN viewed_at IS NULL THEN 0
        WHEN carted_at IS NULL OR carted_at < viewed_at THEN 1
        WHEN checkout_at IS NULL OR checkout_at < carted_at THEN 2
        WHEN purchased_at IS NULL OR purchased_at < checkout_at THEN 3
        ELSE 4
    END AS step_reached,
    carted_at IS NOT NULL AND purchased_at IS NULL AS abandoned_cart
FROM firsts
