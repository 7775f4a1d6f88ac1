-- Each funnel's worst step per day, and its moves since the previous day.
WITH steps AS (
    SELECT *, (lag(sessions) OVER funnel - sessions) * 100 / nullif(lag(sessions) OVER funnel, 0) AS dropoff
    FROM {{funnel_dropoff}}
    WINDOW funnel AS (PARTITION BY event_date, funnel_type, segment ORDER BY step_number)
),
days AS (
    SELECT
        event_date, funnel_type, segment,
        arg_max(sessions, step_number) * 100 / nullif(arg_min(sessions, step_number), 0) AS cvr,
        first(step_name ORDER BY dropoff DESC, step_number) FILTER (dropoff IS NOT NULL) AS worst_step,
        max(dropoff) AS worst
    FROM steps
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(event_date) OVER history AS previous_date, coalesce(cvr, 0) - lag(cvr) OVER history AS cvr_change
    FROM days
    WINDOW history AS (PARTITION BY funnel_type, segment ORDER BY event_date)
)
SELECT
    event_date, funnel_type, segment, coalesce(cvr, 0) AS cvr_pct, worst_step, worst AS worst_dropoff_pct,
    CASE WHEN worst >= 80 THEN 'SEVERE' WHEN worst >= 60 THEN 'WARNING' WHEN worst < 60 THEN 'OK' END AS severity,
    previous_date,
    cvr_change,
    coalesce(round(abs(cvr_change), 9) >= 0.3, false) AS cvr_moved,
    (
        SELECT coalesce(list(a.step_name ORDER BY step_number), [])
        FROM steps a JOIN steps b USING (funnel_type, segment, step_number)
        WHERE a.funnel_type = p.funnel_type AND a.segment = p.segment
            AND a.event_date = p.event_date AND b.event_date = p.previous_date
            AND round(abs(a.dropoff - b.dropoff), 9) >= 5
    ) AS moved_steps
FROM paired p
