-- Sessions with a page view, each with its landing page.
WITH sessions AS (
    SELECT
        event_date, user_pseudo_id, session_id,
        first(page_location ORDER BY event_time, page_location) FILTER (event_name = 'page_view') AS location,
        coalesce(sum(engagement_time_msec), 0) / 1000 AS seconds,
        max(CASE
            WHEN event_name IN ('10% Scroll', '25% Scroll', '50% Scroll', '75% Scroll', '100% Scroll')
                THEN split_part(event_name, '%', 1)::INTEGER
            WHEN event_name = 'scroll' AND percent_scrolled = 90 THEN 90
            ELSE 0
        END) AS depth,
        count(*) FILTER (event_name = 'page_view') AS page_views,
        count(*) FILTER (event_name = 'view_item') AS pdp_views,
        count(*) FILTER (event_name = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(revenue_krw) FILTER (event_name = 'purchase'), 0) AS revenue,
        min(utm_content) AS content
    FROM {{flatten_events}}
    WHERE shard BETWEEN '20250502' AND '20250701'
        AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND page_location IS NOT NULL
    GROUP BY ALL
)
SELECT *, split_part(location, '?', 1) AS landing_url
FROM sessions
WHERE page_views > 0
