-- Engagement, scroll reach and sales per day and landing page.
WITH commonest AS (
    SELECT event_date, landing_url, first(content ORDER BY sessions DESC, content) AS content
    FROM {{landing_content_sessions}}
    WHERE content IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_date,
    landing_url,
    nullif(regexp_extract(landing_url, '(?s)https?://[^/]+(.*)', 1), '') AS landing_path,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    round(avg(seconds)::DECIMAL(30, 9), 1)::DOUBLE AS avg_engagement_sec,
    round(avg(depth)::DECIMAL(30, 9), 1)::DOUBLE AS avg_scroll_pct,
    count(*) FILTER (seconds < 10) AS quick_exit_sessions,
    count(*) FILTER (page_views = 1) AS bounce_sessions,
    count(*) FILTER (depth >= 10) AS scroll_10_sessions,
    count(*) FILTER (depth >= 25) AS scroll_25_sessions,
    count(*) FILTER (depth >= 50) AS scroll_50_sessions,
    count(*) FILTER (depth >= 75) AS scroll_75_sessions,
    count(*) FILTER (depth >= 90) AS scroll_90_sessions,
    count(*) FILTER (depth >= 100) AS scroll_100_sessions,
    sum(pdp_views)::BIGINT AS pdp_views,
    sum(add_to_carts)::BIGINT AS add_to_carts,
    sum(checkouts)::BIGINT AS checkouts,
    sum(purchases)::BIGINT AS purchases,
    sum(revenue) AS revenue,
    avg(purchases) * 100 AS session_cvr_pct,
    any_value(commonest.content) AS top_utm_content
FROM {{landing_sessions}} LEFT JOIN commonest USING (event_date, landing_url)
GROUP BY 1, 2
