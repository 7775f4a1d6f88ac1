-- Daily account totals with changes, alert and action.
SELECT
    event_date, impressions, clicks, cost_krw, purchases, revenue, active_campaigns,
    round((clicks * 100 / nullif(impressions, 0))::DECIMAL(30, 9), 2)::DOUBLE AS ctr_pct,
    round((cost_krw / nullif(clicks, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpc_krw,
    round((cost_krw / nullif(purchases, 0))::DECIMAL(30, 9), 0)::DOUBLE AS cpa_krw,
    round(roas::DECIMAL(30, 9), 2)::DOUBLE AS roas,
    round((purchases * 100 / nullif(clicks, 0))::DECIMAL(30, 9), 2)::DOUBLE AS click_cvr_pct,
    round(imp_dod::DECIMAL(30, 9), 1)::DOUBLE AS imp_dod_pct,
    round(clk_dod::DECIMAL(30, 9), 1)::DOUBLE AS clk_dod_pct,
    round(cost_dod::DECIMAL(30, 9), 1)::DOUBLE AS cost_dod_pct,
    round(pur_dod::DECIMAL(30, 9), 1)::DOUBLE AS pur_dod_pct,
    round(rev_dod::DECIMAL(30, 9), 1)::DOUBLE AS rev_dod_pct,
    round(roas_dod::DECIMAL(30, 9), 1)::DOUBLE AS roas_dod_pct,
    round(imp_wow::DECIMAL(30, 9), 1)::DOUBLE AS imp_wow_pct,
    round(clk_wow::DECIMAL(30, 9), 1)::DOUBLE AS clk_wow_pct,
    round(cost_wow::DECIMAL(30, 9), 1)::DOUBLE AS cost_wow_pct,
    round(pur_wow::DECIMAL(30, 9), 1)::DOUBLE AS pur_wow_pct,
    round(rev_wow::DECIMAL(30, 9), 1)::DOUBLE AS rev_wow_pct,
    round(roas_wow::DECIMAL(30, 9), 1)::DOUBLE AS roas_wow_pct,
    round(imp_mom::DECIMAL(30, 9), 1)::DOUBLE AS imp_mom_pct,
    round(clk_mom::DECIMAL(30, 9), 1)::DOUBLE AS clk_mom_pct,
    round(cost_mom::DECIMAL(30, 9), 1)::DOUBLE AS cost_mom_pct,
    round(pur_mom::DECIMAL(30, 9), 1)::DOUBLE AS pur_mom_pct,
    round(rev_mom::DECIMAL(30, 9), 1)::DOUBLE AS rev_mom_pct,
    round(roas_mom::DECIMAL(30, 9), 1)::DOUBLE AS roas_mom_pct,
    CASE
        WHEN abs(rev_wow) >= 20 THEN if(rev_wow < 0, 'REVENUE_DOWN', 'REVENUE_UP')
        WHEN abs(cost_wow) >= 30 THEN if(cost_wow < 0, 'COST_DOWN', 'COST_UP')
        ELSE if(roas_wow <= -15, 'ROAS_DOWN', 'NORMAL')
    END AS alert_status,
    CASE
        WHEN rev_wow <= -20 AND cost_wow IS NOT NULL THEN if(cost_wow >= 0, 'CHECK_KEYWORDS', 'RESTORE_BUDGET')
        WHEN roas_wow <= -15 THEN 'LOWER_BIDS'
        ELSE if(cost_wow >= 30 AND rev_wow >= 0, 'KEEP_BUDGET', 'MONITOR')
    END AS recommended_action
FROM {{search_daily_changes}}
