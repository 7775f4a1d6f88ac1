-- Each theme's use by the shop and by the market.
WITH own AS (
    SELECT
        appeal_tag, count(DISTINCT ad_id) AS ads, sum(spend_krw) AS spend, sum(meta_purchase_value) AS revenue
    FROM (SELECT ad_id, unnest(appeal_tags) AS appeal_tag FROM {{creative_appeal_tags}})
    LEFT JOIN (FROM ad_insights WHERE breakdown = 'base' AND event_date BETWEEN '2025-05-02' AND '2025-07-01')
        USING (ad_id)
    GROUP BY ALL
),
market AS (
    SELECT appeal_tag, count(DISTINCT ad_id) AS ads, count(DISTINCT page_name) AS advertisers
    FROM (SELECT *, unnest(appeal_tags) AS appeal_tag FROM {{market_winners}})
    GROUP BY ALL
),
shares AS (
    SELECT
        appeal_tag,
        coalesce(own.ads, 0) AS own_ad_count,
        coalesce(market.ads, 0) AS market_ad_count,
        coalesce(advertisers, 0) AS market_advertiser_count,
        coalesce(spend, 0) AS own_spend,
        coalesce(revenue, 0) AS own_revenue,
        own_ad_count * 100 / sum(own.ads) OVER () AS ours,
        market_ad_count * 100 / sum(market.ads) OVER () AS theirs
    FROM own FULL JOIN market USING (appeal_tag)
)
SELECT
    * EXCLUDE (ours, theirs),
    round(ours::DECIMAL(30, 9), 1)::DOUBLE AS own_share_pct,
    round(theirs::DECIMAL(30, 9), 1)::DOUBLE AS market_share_pct,
    round((theirs - ours)::DECIMAL(30, 9), 1)::DOUBLE AS gap_pct,
    CASE
        WHEN own_ad_count = 0 THEN 'UNTOUCHED'
        WHEN round(theirs - ours, 9) > 10 THEN 'UNDERUSED'
        WHEN round(theirs - ours, 9) < -10 THEN 'OVERUSED'
        ELSE 'BALANCED'
    END AS gap_status
FROM shares
