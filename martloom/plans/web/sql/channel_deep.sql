-- Sixty days of session quality and sales per channel.
WITH visits AS (
    SELECT
        event_date, lower(source) AS source, lower(medium) AS medium, lower(campaign) AS campaign,
        user_pseudo_id, session_id,
        coalesce(sum(engagement_time_msec), 0) / 1000 AS seconds,
        count(*) FILTER (event_name = 'page_view') AS viewed,
        count(*) FILTER (event_name = 'add_to_cart') AS carted,
        count(*) FILTER (event_name = 'begin_checkout') AS checked_out,
        count(*) FILTER (event_name = 'purchase') AS bought,
        coalesce(sum(revenue_krw) FILTER (event_name = 'purchase'), 0) AS paid
    FROM {{flatten_events}}
    WHERE shard BETWEEN '20250502' AND '20250701' AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_date, source, medium, campaign,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    avg(seconds) AS avg_session_duration,
    avg(if(viewed <= 1, 100, 0)) AS bounce_rate,
    sum(viewed)::BIGINT AS page_views,
    sum(carted)::BIGINT AS add_to_carts,
    sum(checked_out)::BIGINT AS checkouts,
    sum(bought)::BIGINT AS purchases,
    sum(paid) AS revenue,
    avg(bought) * 100 AS cvr_pct
FROM visits
GROUP BY ALL
