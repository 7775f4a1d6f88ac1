-- The headline columns of the fatigue mart.
SELECT
    ad_id, ad_name, first_active_date, last_active_date, running_days, life_spend, life_ctr, life_freq, life_ga_roas,
    r7_spend, r7_ctr, r7_cpc, r7_cpm, r7_freq, f7_ctr, f7_cpc, f7_cpm, f7_freq,
    ctr_change_pct, cpc_change_pct, cpm_change_pct, signal_count, fatigue_score, fatigue_grade, estimated_days_remaining
FROM {{fatigue_signals}}
