-- Attribution by brute force: every purchase is paired with every one of its touches.
WITH purchases AS (
    SELECT row_number() OVER () AS purchase, user_pseudo_id, event_time AS bought_at, local_date AS day, revenue_usd
        AS paid
    FROM {{flatten_events}}
    WHERE event_name = 'purchase' AND revenue_usd IS NOT NULL
),
pairs AS (
    SELECT
        purchase, day, paid, source, medium, campaign,
        row_number() OVER (PARTITION BY purchase ORDER BY event_time, source, medium, campaign) AS nth,
        count(*) OVER (PARTITION BY purchase) AS n
    FROM purchases JOIN {{flatten_events}} USING (user_pseudo_id)
    WHERE event_name = 'session_start' AND event_time BETWEEN bought_at - INTERVAL 720 HOUR AND bought_at
),
weighted AS (
    SELECT *, CASE WHEN n <= 2 THEN 1 / n WHEN nth IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END AS weight FROM pairs
)
SELECT
    day AS event_date, source, medium, campaign,
    count(DISTINCT purchase) AS conversions_touched,
    round(sum(if(nth = 1, paid, 0))::DECIMAL(30, 9), 2)::DOUBLE AS first_touch_revenue,
    round(sum(if(nth = n, paid, 0))::DECIMAL(30, 9), 2)::DOUBLE AS last_touch_revenue,
    round(sum(paid / n)::DECIMAL(30, 9), 2)::DOUBLE AS linear_revenue,
    round(sum(paid * weight)::DECIMAL(30, 9), 2)::DOUBLE AS position_based_revenue
FROM weighted
GROUP BY ALL
