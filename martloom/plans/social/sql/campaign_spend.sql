-- The social platform's figures per day and campaign tag, with the site's name for the campaign.
SELECT
    event_date,
    'meta' AS utm_source,
    lower(coalesce(any_value(label), s.utm_campaign)) AS utm_campaign,
    s.utm_campaign AS meta_campaign,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(spend_krw)::DOUBLE AS spend_krw,
    sum(platform_conversions)::BIGINT AS platform_conversions,
    sum(platform_revenue)::DOUBLE AS platform_revenue
FROM ad_spend s
LEFT JOIN (
    SELECT pattern, arg_min(label, rule_id) AS label FROM lookup_rules WHERE rule_set = 'campaign_map' GROUP BY pattern
) ON pattern = s.utm_campaign
WHERE platform = 'meta' AND event_date BETWEEN '2025-04-02' AND '2025-07-01'
GROUP BY event_date, s.utm_campaign
