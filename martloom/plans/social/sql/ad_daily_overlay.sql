-- Each ad's last seven days beside the seven before, aligned by position.
WITH recent AS (
    SELECT *, (max(event_date) OVER () - event_date) // 7 AS weeks_back
    FROM {{creative_performance}}
    QUALIFY weeks_back <= 1
),
dates AS (
    SELECT DISTINCT weeks_back, event_date, dense_rank() OVER (PARTITION BY weeks_back ORDER BY event_date) AS day_index
    FROM recent
)
SELECT
    ad_id, c.day_index::INTEGER AS day_index, c.event_date, p.event_date AS previous_date,
    coalesce(sum(spend_krw) FILTER (recent.event_date = c.event_date), 0) AS spend_krw,
    coalesce(sum(meta_purchase_value) FILTER (recent.event_date = c.event_date), 0) AS meta_purchase_value,
    coalesce(sum(ga_revenue) FILTER (recent.event_date = c.event_date), 0) AS ga_revenue,
    coalesce(sum(spend_krw) FILTER (recent.event_date = p.event_date), 0) AS previous_spend_krw,
    coalesce(sum(meta_purchase_value) FILTER (recent.event_date = p.event_date), 0) AS previous_meta_purchase_value,
    coalesce(sum(ga_revenue) FILTER (recent.event_date = p.event_date), 0) AS previous_ga_revenue
FROM recent
JOIN dates c ON c.weeks_back = 0
LEFT JOIN dates p ON p.weeks_back = 1 AND p.day_index = c.day_index
GROUP BY ALL
