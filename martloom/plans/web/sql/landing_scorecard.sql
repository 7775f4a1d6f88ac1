-- Last week's landing pages and the whole site, rated.
WITH figures AS (
    SELECT
        if(grouping(landing_url) = 0, 'page', 'overall') AS level,
        landing_url,
        count(*) AS sessions,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue) AS revenue,
        avg(seconds) AS avg_engagement_sec,
        avg(depth) AS avg_scroll_pct,
        avg(if(page_views = 1, 100, 0)) AS bounce_rate_pct,
        avg(if(seconds < 10, 100, 0)) AS quick_exit_rate_pct,
        avg(add_to_carts * 100) AS atc_rate_pct,
        avg(purchases * 100) AS cvr_pct,
        coalesce(sum(revenue) / nullif(sum(purchases), 0), 0) AS aov
    FROM {{landing_sessions}}
    WHERE event_date >= '2025-06-24' AND landing_url <> ''
    GROUP BY ROLLUP (landing_url)
    HAVING count(*) >= if(grouping(landing_url) = 0, 10, 1)
)
SELECT
    *,
    CASE WHEN round(avg_engagement_sec, 9) >= 30 THEN 'GOOD' WHEN round(avg_engagement_sec, 9) >= 10 THEN 'WARN' ELSE
        'BAD' END AS engagement_band,
    CASE WHEN cvr_pct >= 1 THEN 'GOOD' WHEN cvr_pct >= 0.3 THEN 'WARN' ELSE 'BAD' END AS cvr_band,
    CASE WHEN avg_scroll_pct >= 50 THEN 'GOOD' WHEN avg_scroll_pct >= 30 THEN 'WARN' ELSE 'BAD' END AS scroll_band,
    CASE WHEN bounce_rate_pct <= 40 THEN 'GOOD' WHEN bounce_rate_pct <= 70 THEN 'WARN' ELSE 'BAD' END AS bounce_band
FROM figures
