-- Each channel's last seven days against the seven before.
WITH weeks AS (
    SELECT
        utm_source,
        weeks_back,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(spend_krw), 0) AS spend,
        coalesce(sum(sessions), 0)::BIGINT AS sessions,
        coalesce(sum(purchases), 0)::BIGINT AS purchases,
        coalesce(sum(ga_revenue), 0) AS revenue
    FROM (SELECT *, (max(event_date) OVER () - event_date) // 7 AS weeks_back FROM {{channel_with_spend}})
    WHERE weeks_back <= 1
    GROUP BY ALL
),
compared AS (
    SELECT
        utm_source,
        metric,
        coalesce(max(amount) FILTER (weeks_back = 0), 0) AS current_value,
        coalesce(max(amount) FILTER (weeks_back = 1), 0) AS previous_value
    FROM weeks, LATERAL (VALUES
        ('spend_krw', spend), ('sessions', sessions), ('purchases', purchases), ('ga_revenue', revenue),
        ('cpc', if(clicks > 0, spend / clicks, 0)),
        ('cpa_krw', if(purchases > 0, spend / purchases, 0)),
        ('roas', if(spend > 0, revenue / spend, 0)),
        ('ctr_pct', if(impressions > 0, clicks * 100 / impressions, 0)),
        ('session_cvr_pct', if(sessions > 0, purchases * 100 / sessions, 0))
    ) metrics(metric, amount)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN previous_value = 0 THEN NULL
        WHEN ends_with(metric, '_pct') THEN current_value - previous_value
        ELSE (current_value - previous_value) * 100 / abs(previous_value)
    END AS delta,
    CASE WHEN round(delta, 9) > 0.5 THEN 'UP' WHEN round(delta, 9) < -0.5 THEN 'DOWN' WHEN delta IS NOT NULL THEN 'FLAT'
        END AS direction,
    CASE WHEN round(abs(delta), 9) >= 5 THEN if((delta > 0) <> (metric IN ('cpc', 'cpa_krw')), 'GOOD', 'BAD') END
        AS verdict
FROM compared
