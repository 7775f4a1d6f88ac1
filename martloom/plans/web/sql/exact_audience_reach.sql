-- The true counts that the audience sketches estimate.
SELECT
    CASE WHEN grouping(local_date) = 0 THEN 'day' WHEN grouping(monday) = 0 THEN 'week' ELSE 'all' END AS grain,
    coalesce(local_date, monday) AS period_start,
    source,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT (user_pseudo_id, session_id)) FILTER (user_pseudo_id IS NOT NULL AND session_id IS NOT NULL)
        AS sessions
FROM (SELECT *, date_trunc('week', local_date)::DATE AS monday FROM {{flatten_events}})
GROUP BY GROUPING SETS ((local_date), (monday), ()), GROUPING SETS ((source), ())
HAVING count(*) > 0
