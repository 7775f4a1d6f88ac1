-- Yesterday's sessions by engagement tier.
WITH visits AS (
    SELECT
        event_date, user_pseudo_id, session_id,
        count(*) FILTER (event_name = 'page_view') AS page_views,
        sum(engagement_time_msec) / 1000 AS seconds,
        max(if(event_name = 'scroll' AND percent_scrolled >= 90, 1, 0)) AS scrolled,
        max(if(event_name = 'file_download', 1, 0)) AS downloaded,
        max(if(event_name = 'video_start', 1, 0)) AS started,
        max(if(event_name = 'video_complete', 1, 0)) AS completed,
        max(if(event_name = 'click' AND outbound = 'true', 1, 0)) AS left_site
    FROM {{site_events}}
    WHERE shard = '20250630'
        AND event_name IN ('page_view', 'scroll', 'click', 'file_download', 'video_start', 'video_progress',
            'video_complete')
    GROUP BY ALL
)
SELECT
    event_date,
    CASE WHEN signs >= 2 OR seconds >= 60 THEN 'high' WHEN signs >= 1 OR seconds >= 15 THEN 'medium' ELSE 'low' END
        AS engagement_tier,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT session_id) AS sessions,
    round(avg(page_views)::DECIMAL(30, 9), 2)::DOUBLE AS avg_pageviews_per_session,
    round(avg(seconds)::DECIMAL(30, 9), 1)::DOUBLE AS avg_engagement_seconds,
    sum(scrolled)::BIGINT AS scroll_90pct_sessions,
    sum(downloaded)::BIGINT AS download_sessions,
    sum(started)::BIGINT AS video_start_sessions,
    sum(completed)::BIGINT AS video_complete_sessions,
    sum(left_site)::BIGINT AS outbound_click_sessions
FROM (SELECT *, scrolled + downloaded + started + completed + left_site AS signs FROM visits)
GROUP BY ALL
