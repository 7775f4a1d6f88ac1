-- Moving averages, weekly change and direction of each keyword.
SELECT
    event_date, keyword, campaign_name, campaign_type, impressions, clicks, cost_krw, purchases, revenue,
    round((clicks * 100 / nullif(impressions, 0))::DECIMAL(30, 9), 2)::DOUBLE AS ctr_pct,
    round((cost_krw / nullif(clicks, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpc_krw,
    round((revenue / nullif(cost_krw, 0))::DECIMAL(30, 9), 2)::DOUBLE AS roas,
    round((purchases * 100 / nullif(clicks, 0))::DECIMAL(30, 9), 2)::DOUBLE AS click_cvr_pct,
    round(imp_avg::DECIMAL(30, 9), 0)::DOUBLE AS imp_7d_avg,
    round(clk_avg::DECIMAL(30, 9), 1)::DOUBLE AS clk_7d_avg,
    round(cost_avg::DECIMAL(30, 9), 0)::DOUBLE AS cost_7d_avg,
    round(pur_avg::DECIMAL(30, 9), 1)::DOUBLE AS pur_7d_avg,
    round(rev_avg::DECIMAL(30, 9), 0)::DOUBLE AS rev_7d_avg,
    round(imp_wow::DECIMAL(30, 9), 1)::DOUBLE AS imp_wow_pct,
    round(clk_wow::DECIMAL(30, 9), 1)::DOUBLE AS clk_wow_pct,
    round(cost_wow::DECIMAL(30, 9), 1)::DOUBLE AS cost_wow_pct,
    round(rev_wow::DECIMAL(30, 9), 1)::DOUBLE AS rev_wow_pct,
    CASE WHEN rev_avg_change >= 15 THEN 'RISING' WHEN rev_avg_change <= -15 THEN 'FALLING' ELSE 'FLAT' END
        AS trend_direction
FROM {{keyword_series}}
