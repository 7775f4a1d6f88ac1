-- Weekly cohorts and their activity in each week.
WITH activity AS (
    SELECT *, date_trunc('week', min(local_date) OVER (PARTITION BY user_pseudo_id))::DATE AS cohort_week
    FROM {{flatten_events}}
    WHERE event_name IN ('session_start', 'purchase') AND user_pseudo_id IS NOT NULL
)
SELECT
    cohort_week,
    ((local_date - cohort_week) // 7)::INTEGER AS week_number,
    cohort_size,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'session_start') AS retained_users,
    round((retained_users * 100 / cohort_size)::DECIMAL(30, 9), 2)::DOUBLE AS retention_rate_pct,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS repurchase_users,
    round((repurchase_users * 100 / cohort_size)::DECIMAL(30, 9), 2)::DOUBLE AS repurchase_rate_pct,
    round(coalesce(sum(revenue_usd) FILTER (event_name = 'purchase'), 0)::DECIMAL(30, 9), 2)::DOUBLE AS revenue
FROM (SELECT *, count(DISTINCT user_pseudo_id) OVER (PARTITION BY cohort_week) AS cohort_size FROM activity)
GROUP BY 1, 2, 3
