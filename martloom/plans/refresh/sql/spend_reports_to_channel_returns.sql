-- The channel mart over the merged spend table, beside the spend it had before.
WITH merged AS (FROM {{merged_ad_spend}}),
earlier AS (SELECT event_date, meta_campaign, spend_krw AS previous_spend_krw FROM {{campaign_spend}}),
refreshed AS (WITH ad_spend AS (FROM merged) FROM {{channel_with_spend}})
SELECT
    event_date, meta_campaign, utm_campaign, impressions, clicks, spend_krw, platform_revenue,
    sessions, purchases, ga_revenue, ga_revenue / nullif(spend_krw, 0) AS roas, previous_spend_krw
FROM refreshed LEFT JOIN earlier USING (event_date, meta_campaign)
WHERE meta_campaign IS NOT NULL
