-- Each source's revenue on every day from its first purchase to its last.
WITH purchases AS (
    SELECT lower(source) AS source, event_date, revenue_krw FROM {{site_events}} WHERE event_name = 'purchase'
),
days AS (
    SELECT source, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM purchases
    GROUP BY source
)
SELECT source, event_date, coalesce(sum(revenue_krw), 0) AS actual_revenue
FROM days LEFT JOIN purchases USING (source, event_date)
GROUP BY ALL
