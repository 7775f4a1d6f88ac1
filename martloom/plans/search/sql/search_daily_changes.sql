-- Daily account totals with unrounded changes.
WITH days AS (
    SELECT
        event_date,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost_krw) AS cost_krw,
        sum(conversions)::BIGINT AS purchases,
        sum(conversion_value) AS revenue,
        count(DISTINCT campaign_id) AS active_campaigns,
        sum(conversion_value) / nullif(sum(cost_krw), 0) AS roas
    FROM search_stats
    WHERE coalesce(device, '') = ''
    GROUP BY ALL
)
SELECT
    *,
    round((impressions / nullif(lag(impressions, 1) OVER history, 0) - 1) * 100, 9) AS imp_dod,
    round((clicks / nullif(lag(clicks, 1) OVER history, 0) - 1) * 100, 9) AS clk_dod,
    round((cost_krw / nullif(lag(cost_krw, 1) OVER history, 0) - 1) * 100, 9) AS cost_dod,
    round((purchases / nullif(lag(purchases, 1) OVER history, 0) - 1) * 100, 9) AS pur_dod,
    round((revenue / nullif(lag(revenue, 1) OVER history, 0) - 1) * 100, 9) AS rev_dod,
    round((roas / nullif(lag(roas, 1) OVER history, 0) - 1) * 100, 9) AS roas_dod,
    round((impressions / nullif(lag(impressions, 7) OVER history, 0) - 1) * 100, 9) AS imp_wow,
    round((clicks / nullif(lag(clicks, 7) OVER history, 0) - 1) * 100, 9) AS clk_wow,
    round((cost_krw / nullif(lag(cost_krw, 7) OVER history, 0) - 1) * 100, 9) AS cost_wow,
    round((purchases / nullif(lag(purchases, 7) OVER history, 0) - 1) * 100, 9) AS pur_wow,
    round((revenue / nullif(lag(revenue, 7) OVER history, 0) - 1) * 100, 9) AS rev_wow,
    round((roas / nullif(lag(roas, 7) OVER history, 0) - 1) * 100, 9) AS roas_wow,
    round((impressions / nullif(lag(impressions, 30) OVER history, 0) - 1) * 100, 9) AS imp_mom,
    round((clicks / nullif(lag(clicks, 30) OVER history, 0) - 1) * 100, 9) AS clk_mom,
    round((cost_krw / nullif(lag(cost_krw, 30) OVER history, 0) - 1) * 100, 9) AS cost_mom,
    round((purchases / nullif(lag(purchases, 30) OVER history, 0) - 1) * 100, 9) AS pur_mom,
    round((revenue / nullif(lag(revenue, 30) OVER history, 0) - 1) * 100, 9) AS rev_mom,
    round((roas / nullif(lag(roas, 30) OVER history, 0) - 1) * 100, 9) AS roas_mom
FROM days
WINDOW history AS (ORDER BY event_date)
