-- The filled weekday-by-hour grid of each measure, with ranks.
WITH cells AS (
    SELECT
        unnest(['users', 'sessions', 'add_to_carts', 'purchases', 'revenue']) AS metric,
        day_of_week_num,
        hour_of_day,
        unnest([users, sessions, add_to_carts, purchases, revenue]) AS seen
    FROM (SELECT (range // 24 + 1)::INTEGER AS day_of_week_num, (range % 24)::INTEGER AS hour_of_day FROM range(168))
    LEFT JOIN {{time_heatmap}} USING (day_of_week_num, hour_of_day)
),
totals AS (
    SELECT
        *,
        coalesce(seen, 0) AS metric_value,
        max(coalesce(seen, 0)) OVER (PARTITION BY metric) AS peak,
        avg(seen) OVER (PARTITION BY metric) AS mean,
        round(sum(coalesce(seen, 0)) OVER (PARTITION BY metric, day_of_week_num), 9) AS day_total,
        round(sum(coalesce(seen, 0)) OVER (PARTITION BY metric, hour_of_day), 9) AS hour_total
    FROM cells
)
SELECT
    metric, day_of_week_num, hour_of_day, metric_value,
    if(peak > 0, metric_value / peak, 0) AS intensity,
    if(mean > 0, metric_value / mean, 0) AS multiple_of_mean,
    round(multiple_of_mean, 9) >= 5 AS is_extreme,
    (rank() OVER (PARTITION BY metric ORDER BY metric_value DESC, day_of_week_num, hour_of_day))::INTEGER AS cell_rank,
    (dense_rank() OVER (PARTITION BY metric ORDER BY day_total DESC, day_of_week_num))::INTEGER AS day_rank,
    (dense_rank() OVER (PARTITION BY metric ORDER BY hour_total DESC, hour_of_day))::INTEGER AS hour_rank
FROM totals
