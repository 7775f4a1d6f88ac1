-- Each campaign's last seven active dates against the seven before.
WITH weeks AS (
    SELECT
        campaign_name,
        week,
        sum(conversion_value) AS revenue,
        sum(cost_krw) AS cost,
        sum(impressions)::BIGINT AS impressions,
        coalesce(sum(cost_krw) / nullif(sum(clicks), 0), 0) AS cpc,
        coalesce(sum(clicks) * 100 / nullif(sum(impressions), 0), 0) AS ctr,
        coalesce(sum(conversions) * 100 / nullif(sum(clicks), 0), 0) AS cvr
    FROM (
        SELECT *, (dense_rank() OVER (PARTITION BY campaign_name ORDER BY event_date DESC) - 1) // 7 AS week
        FROM search_stats
        WHERE event_date BETWEEN '2025-04-02' AND '2025-07-01' AND campaign_name <> ''
    )
    GROUP BY ALL
),
changes AS (
    SELECT
        campaign_name,
        r.revenue AS recent_revenue,
        coalesce(p.revenue, 0) AS previous_revenue,
        coalesce(round((r.revenue - p.revenue) * 100 / nullif(p.revenue, 0), 9), 0) AS revenue_change_pct,
        coalesce(round((r.cost - p.cost) * 100 / nullif(p.cost, 0), 9), 0) AS cost_change_pct,
        coalesce(round((r.impressions - p.impressions) * 100 / nullif(p.impressions, 0), 9), 0)
            AS impressions_change_pct,
        coalesce(round((r.cpc - p.cpc) * 100 / nullif(p.cpc, 0), 9), 0) AS cpc_change_pct,
        coalesce(round((r.ctr - p.ctr) * 100 / nullif(p.ctr, 0), 9), 0) AS ctr_change_pct,
        coalesce(round((r.cvr - p.cvr) * 100 / nullif(p.cvr, 0), 9), 0) AS cvr_change_pct
    FROM (FROM weeks WHERE week = 0) r LEFT JOIN (FROM weeks WHERE week = 1) p USING (campaign_name)
),
keywords AS (
    SELECT campaign_name, bool_or(cost_30d > 3000 AND roas < 1) AS dead, bool_or(roas >= 5) AS star
    FROM {{keyword_grades}}
    GROUP BY ALL
)
SELECT
    changes.*,
    CASE WHEN revenue_change_pct < -5 THEN 'DOWN' WHEN revenue_change_pct > 5 THEN 'UP' ELSE 'FLAT' END AS trend,
    CASE trend
        WHEN 'DOWN' THEN list_where(['IMPRESSIONS', 'CPC', 'CTR', 'CVR', 'DEAD_KEYWORDS'], [
            abs(impressions_change_pct) > 15, abs(cpc_change_pct) > 15, abs(ctr_change_pct) > 15,
            abs(cvr_change_pct) > 15, dead IS TRUE
        ])
        WHEN 'UP' THEN list_where(['IMPRESSIONS', 'CVR', 'CPC', 'STAR_KEYWORDS'], [
            impressions_change_pct > 15, cvr_change_pct > 15, cpc_change_pct < -10, star IS TRUE
        ])
        ELSE []
    END AS causes,
    CASE WHEN revenue_change_pct < -10 THEN 'DEFEND' WHEN revenue_change_pct > 10 THEN 'SCALE' ELSE 'TUNE' END AS action
FROM changes LEFT JOIN keywords USING (campaign_name)
