-- Image against video ROAS for last week's best-selling themes.
WITH formats AS (
    SELECT appeal_tag, creative_type, sum(spend_krw) AS spend, sum(meta_purchase_value) AS revenue
    FROM {{appeal_performance}}
    WHERE event_date >= '2025-06-24'
    GROUP BY ALL
)
SELECT
    appeal_tag,
    (rank() OVER (ORDER BY max(revenue) DESC, appeal_tag))::INTEGER AS place,
    first(creative_type ORDER BY revenue DESC, creative_type) AS best_format,
    max(revenue) AS best_revenue,
    round(coalesce(max(revenue / nullif(spend, 0)) FILTER (creative_type = 'image'), 0)::DECIMAL(30, 9), 2)::DOUBLE
        AS image_roas,
    round(coalesce(max(revenue / nullif(spend, 0)) FILTER (creative_type = 'video'), 0)::DECIMAL(30, 9), 2)::DOUBLE
        AS video_roas
FROM formats
GROUP BY appeal_tag
QUALIFY place <= 10
