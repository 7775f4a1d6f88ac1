-- The weekdays by return on search spend.
WITH weekdays AS (
    SELECT
        (dayofweek(event_date) + 1)::INTEGER AS day_of_week_num,
        count(DISTINCT event_date) AS days,
        sum(cost_krw) AS cost_krw,
        sum(conversion_value) AS revenue,
        coalesce(sum(conversion_value) / nullif(sum(cost_krw), 0), 0) AS roas
    FROM search_stats
    WHERE coalesce(device, '') = ''
    GROUP BY ALL
)
SELECT *, (rank() OVER (ORDER BY roas DESC, day_of_week_num))::INTEGER AS roas_rank FROM weekdays
