-- Sessions that end after more than thirty idle minutes, of the events that came at most two days late.
WITH instants AS (
    SELECT
        user_pseudo_id, event_time, count(*) AS event_count,
        count(*) FILTER (event_name = 'page_view') AS page_views,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        coalesce(sum(revenue_krw) FILTER (event_name = 'purchase'), 0) AS revenue,
        event_time > lag(event_time) OVER (PARTITION BY user_pseudo_id ORDER BY event_time) + INTERVAL 30 MINUTE
            AS after_pause
    FROM {{flatten_events}}
    WHERE user_pseudo_id IS NOT NULL AND try_strptime(shard, '%Y%m%d')::DATE - local_date <= 2
    GROUP BY user_pseudo_id, event_time
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_pseudo_id ORDER BY event_time) AS pauses
    FROM instants
)
SELECT
    user_pseudo_id, min(event_time) AS session_start, max(event_time) AS session_end,
    sum(event_count)::BIGINT AS event_count, sum(page_views)::BIGINT AS page_views,
    sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue
FROM numbered
GROUP BY user_pseudo_id, pauses
