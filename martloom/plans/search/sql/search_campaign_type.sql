-- Daily efficiency and weekly change per campaign type.
WITH days AS (
    SELECT
        event_date, campaign_type,
        count(DISTINCT campaign_id) AS campaigns,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost_krw) AS cost_krw,
        sum(conversions)::BIGINT AS purchases,
        sum(conversion_value) AS revenue
    FROM search_stats
    WHERE coalesce(device, '') = ''
    GROUP BY ALL
)
SELECT
    *,
    round((clicks * 100 / nullif(impressions, 0))::DECIMAL(30, 9), 2)::DOUBLE AS ctr_pct,
    round((cost_krw / nullif(clicks, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpc_krw,
    round((cost_krw * 1000 / nullif(impressions, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpm_krw,
    round((cost_krw / nullif(purchases, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpa_krw,
    round((revenue / nullif(cost_krw, 0))::DECIMAL(30, 9), 2)::DOUBLE AS roas,
    round((purchases * 100 / nullif(clicks, 0))::DECIMAL(30, 9), 2)::DOUBLE AS click_cvr_pct,
    round(((impressions / nullif(lag(impressions, 7) OVER history, 0) - 1) * 100)::DECIMAL(30, 9), 1)::DOUBLE
        AS imp_wow_pct,
    round(((clicks / nullif(lag(clicks, 7) OVER history, 0) - 1) * 100)::DECIMAL(30, 9), 1)::DOUBLE AS clk_wow_pct,
    round(((cost_krw / nullif(lag(cost_krw, 7) OVER history, 0) - 1) * 100)::DECIMAL(30, 9), 1)::DOUBLE AS cost_wow_pct,
    round(((revenue / nullif(lag(revenue, 7) OVER history, 0) - 1) * 100)::DECIMAL(30, 9), 1)::DOUBLE AS rev_wow_pct,
    CASE
        WHEN revenue / nullif(cost_krw, 0) >= 5 THEN 'HIGH_ROAS'
        WHEN revenue / nullif(cost_krw, 0) >= 2 THEN 'STABLE'
        WHEN revenue / nullif(cost_krw, 0) >= 1 THEN 'BREAKEVEN'
        ELSE 'LOSS'
    END AS efficiency_grade
FROM days
WINDOW history AS (PARTITION BY campaign_type ORDER BY event_date)
