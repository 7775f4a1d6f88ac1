-- The last thirty days of each keyword, with unrounded averages and changes.
WITH days AS (
    SELECT
        event_date, keyword, campaign_name, campaign_type,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost_krw) AS cost_krw,
        sum(conversions)::BIGINT AS purchases,
        sum(conversion_value) AS revenue
    FROM search_stats
    WHERE coalesce(device, '') = '' AND keyword <> ''
    GROUP BY ALL
),
moving AS (
    SELECT
        *,
        avg(impressions) OVER (history ROWS 6 PRECEDING) AS imp_avg,
        avg(clicks) OVER (history ROWS 6 PRECEDING) AS clk_avg,
        avg(cost_krw) OVER (history ROWS 6 PRECEDING) AS cost_avg,
        avg(purchases) OVER (history ROWS 6 PRECEDING) AS pur_avg,
        avg(revenue) OVER (history ROWS 6 PRECEDING) AS rev_avg,
        round((impressions / nullif(lag(impressions, 7) OVER history, 0) - 1) * 100, 9) AS imp_wow,
        round((clicks / nullif(lag(clicks, 7) OVER history, 0) - 1) * 100, 9) AS clk_wow,
        round((cost_krw / nullif(lag(cost_krw, 7) OVER history, 0) - 1) * 100, 9) AS cost_wow,
        round((revenue / nullif(lag(revenue, 7) OVER history, 0) - 1) * 100, 9) AS rev_wow
    FROM days
    WINDOW history AS (PARTITION BY keyword, campaign_name ORDER BY event_date, campaign_type)
)
SELECT *, round((rev_avg / nullif(lag(rev_avg, 7) OVER history, 0) - 1) * 100, 9) AS rev_avg_change
FROM moving
WINDOW history AS (PARTITION BY keyword, campaign_name ORDER BY event_date, campaign_type)
QUALIFY event_date BETWEEN '2025-06-01' AND '2025-07-01'
