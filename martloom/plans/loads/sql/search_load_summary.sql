-- What each fetch holds for each brand.
SELECT
    fetched_at, brand, count(*) AS row_count,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(cost_krw) AS cost_krw,
    sum(conversions)::BIGINT AS conversions,
    sum(conversion_value) AS revenue,
    coalesce(sum(conversion_value) / nullif(sum(cost_krw), 0), 0) AS roas
FROM {{search_report_rows}}
GROUP BY ALL
