-- What the buyers are clustered on.
SELECT
    user_pseudo_id,
    (DATE '2025-07-01' - max(event_date))::INTEGER AS recency_days,
    count(*) AS frequency,
    coalesce(sum(revenue_krw), 0) AS monetary
FROM {{site_events}}
WHERE event_name = 'purchase'
GROUP BY ALL
