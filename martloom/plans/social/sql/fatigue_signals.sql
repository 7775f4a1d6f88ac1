-- Figures, signals, score and grade of wear for each ad that spent.
WITH days AS (
    SELECT
        *,
        spend_krw > 0 AS spent,
        event_date BETWEEN '2025-06-24' AND '2025-06-30' AS recent,
        event_date - min(event_date) FILTER (spend_krw > 0) OVER (PARTITION BY ad_id) BETWEEN 0 AND 6 AS early
    FROM {{creative_performance}}
),
names AS (
    SELECT DISTINCT ON (ad_id) ad_id, ad_name, campaign_name, adset_name
    FROM days
    WHERE spent
    ORDER BY event_date DESC, ad_name DESC NULLS LAST, campaign_name DESC NULLS LAST, adset_name DESC NULLS LAST
),
figures AS (
    SELECT
        ad_id,
        min(event_date) FILTER (spent) AS first_active_date,
        max(event_date) FILTER (spent) AS last_active_date,
        (last_active_date - first_active_date + 1)::INTEGER AS running_days,
        count(DISTINCT event_date) FILTER (spent) AS active_days,
        (sum(impressions))::BIGINT AS life_imps,
        sum(spend_krw) AS life_spend,
        sum(clicks) * 100 / nullif(life_imps, 0) AS life_ctr,
        life_spend / nullif(sum(clicks), 0) AS life_cpc,
        life_spend * 1000 / nullif(life_imps, 0) AS life_cpm,
        sum(frequency * impressions) / nullif(life_imps, 0) AS life_freq,
        sum(ga_purchases)::BIGINT AS life_purchases,
        sum(ga_revenue) AS life_revenue,
        life_revenue / nullif(life_spend, 0) AS life_ga_roas,
        (sum(impressions) FILTER (recent))::BIGINT AS r7_imps,
        sum(spend_krw) FILTER (recent) AS r7_spend,
        sum(clicks) FILTER (recent) * 100 / nullif(r7_imps, 0) AS r7_ctr,
        r7_spend / nullif(sum(clicks) FILTER (recent), 0) AS r7_cpc,
        r7_spend * 1000 / nullif(r7_imps, 0) AS r7_cpm,
        sum(frequency * impressions) FILTER (recent) / nullif(r7_imps, 0) AS r7_freq,
        (sum(impressions) FILTER (early))::BIGINT AS f7_imps,
        sum(spend_krw) FILTER (early) AS f7_spend,
        sum(clicks) FILTER (early) * 100 / nullif(f7_imps, 0) AS f7_ctr,
        f7_spend / nullif(sum(clicks) FILTER (early), 0) AS f7_cpc,
        f7_spend * 1000 / nullif(f7_imps, 0) AS f7_cpm,
        sum(frequency * impressions) FILTER (early) / nullif(f7_imps, 0) AS f7_freq,
        (r7_ctr - f7_ctr) * 100 / nullif(f7_ctr, 0) AS ctr_change_pct,
        (r7_cpc - f7_cpc) * 100 / nullif(f7_cpc, 0) AS cpc_change_pct,
        (r7_cpm - f7_cpm) * 100 / nullif(f7_cpm, 0) AS cpm_change_pct
    FROM days
    GROUP BY ad_id
),
signals AS (
    SELECT
        *,
        coalesce(round(r7_freq, 9) >= 3, false) AS sig_high_freq,
        coalesce(round(ctr_change_pct, 9) <= -25, false) AS sig_ctr_decline,
        coalesce(round(cpc_change_pct, 9) >= 30, false) AS sig_cpc_rise,
        coalesce(round(cpm_change_pct, 9) >= 25, false) AS sig_cpm_rise,
        coalesce(running_days >= 30 AND round(r7_freq, 9) >= 2.5, false) AS sig_long_running,
        list_where([25, 30, 15, 10, 20], [sig_high_freq, sig_ctr_decline, sig_cpc_rise, sig_cpm_rise, sig_long_running])
            AS points,
        r7_ctr / nullif(f7_ctr, 0) AS q
    FROM names JOIN figures USING (ad_id)
)
SELECT
    * EXCLUDE (points, q),
    len(points)::INTEGER AS signal_count,
    coalesce(list_sum(points), 0)::INTEGER AS fatigue_score,
    CASE
        WHEN coalesce(r7_spend, 0) = 0 THEN 'NO_SPEND'
        WHEN life_spend < 10000 THEN 'LOW_SPEND'
        ELSE coalesce(['HEALTHY', 'LOW', 'MEDIUM', 'HIGH'][len(points) + 1], 'CRITICAL')
    END AS fatigue_grade,
    CASE WHEN round(q, 9) <= 0.95 THEN greatest(round(round(running_days * (q - 0.3) / (1 - q), 9)), 0)::BIGINT END
        AS estimated_days_remaining,
    DATE '2025-07-01' AS snapshot_date
FROM signals
