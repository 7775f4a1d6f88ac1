-- Themes ranked over the mart's last thirty days.
WITH recent AS (
    SELECT *, sum(creative_count) OVER (PARTITION BY appeal_tag, event_date) AS ads_that_day
    FROM {{appeal_performance}}
    QUALIFY max(event_date) OVER () - event_date < 30
),
themes AS (
    SELECT
        appeal_tag,
        max(ads_that_day)::BIGINT AS creative_count,
        coalesce(sum(spend_krw), 0) AS spend_krw,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(ga_sessions), 0)::BIGINT AS ga_sessions,
        coalesce(sum(ga_purchases), 0)::BIGINT AS ga_purchases,
        coalesce(sum(ga_revenue), 0) AS ga_revenue,
        coalesce(sum(ga_revenue) / nullif(sum(spend_krw), 0), 0) AS ga_roas,
        coalesce(sum(clicks) * 100 / nullif(sum(impressions), 0), 0) AS ctr_pct,
        coalesce(sum(ga_purchases) * 100 / nullif(sum(ga_sessions), 0), 0) AS ga_cvr_pct
    FROM recent
    GROUP BY ALL
),
ranks AS (
    SELECT
        appeal_tag,
        ctr_pct AS ctr,
        count(*) OVER () AS n,
        (rank() OVER (ORDER BY ga_roas DESC, appeal_tag))::INTEGER AS roas_rank,
        (rank() OVER (ORDER BY ctr_pct DESC, appeal_tag))::INTEGER AS ctr_rank,
        (rank() OVER (ORDER BY ga_cvr_pct DESC, appeal_tag))::INTEGER AS cvr_rank
    FROM themes
    WHERE spend_krw > 10000
    QUALIFY n >= 2
)
SELECT
    themes.*, roas_rank, ctr_rank, cvr_rank,
    coalesce(n >= 2 AND ga_roas < 0.3 AND ctr_pct > (SELECT ctr FROM ranks WHERE ctr_rank = n // 2 + 1), false)
        AS clicks_without_sales,
    coalesce(roas_rank = n AND spend_krw > 50000 AND ga_roas < 0.2, false) AS retire
FROM themes LEFT JOIN ranks USING (appeal_tag)
