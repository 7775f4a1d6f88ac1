-- Each source's last seven days beside the seven before, aligned by position.
WITH recent AS (
    SELECT *, (max(event_date) OVER () - event_date) // 7 AS weeks_back FROM {{daily_kpi}} QUALIFY weeks_back <= 1
),
dates AS (
    SELECT DISTINCT weeks_back, event_date, dense_rank() OVER (PARTITION BY weeks_back ORDER BY event_date) AS day_index
    FROM recent
),
daily AS (
    SELECT
        source, event_date,
        sum(sessions)::BIGINT AS sessions,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue) AS revenue
    FROM recent
    GROUP BY ALL
)
SELECT
    s.source, c.day_index::INTEGER AS day_index, c.event_date, p.event_date AS previous_date,
    coalesce(a.sessions, 0) AS sessions,
    coalesce(a.purchases, 0) AS purchases,
    coalesce(a.revenue, 0) AS revenue,
    coalesce(b.sessions, 0) AS previous_sessions,
    coalesce(b.purchases, 0) AS previous_purchases,
    coalesce(b.revenue, 0) AS previous_revenue
FROM (SELECT DISTINCT source FROM recent) s
JOIN dates c ON c.weeks_back = 0
LEFT JOIN dates p ON p.weeks_back = 1 AND p.day_index = c.day_index
LEFT JOIN daily a ON a.source = s.source AND a.event_date = c.event_date
LEFT JOIN daily b ON b.source = s.source AND b.event_date = p.event_date
