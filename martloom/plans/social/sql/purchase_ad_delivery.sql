-- Each purchase with its buyer's last social ad and that ad's latest earlier delivery.
WITH purchases AS (
    SELECT
        user_pseudo_id, make_timestamp(event_timestamp) AS purchased_at,
        ecommerce.transaction_id, ecommerce.purchase_revenue AS revenue
    FROM web_events WHERE event_name = 'purchase' AND shard NOT LIKE 'intraday%'
),
touches AS (
    SELECT user_pseudo_id AS visitor, utm_content AS ad_id, event_time AS touched_at
    FROM {{flatten_events}}
    WHERE utm_content <> '' AND lower(utm_source) IN ('meta_asc', 'meta', 'facebook', 'fb', 'ig', 'instagram')
),
touched AS (
    SELECT * FROM purchases LEFT JOIN LATERAL (
        SELECT ad_id, touched_at FROM touches
        WHERE visitor = user_pseudo_id AND touched_at BETWEEN purchased_at - INTERVAL 720 HOUR AND purchased_at
        ORDER BY touched_at DESC, ad_id LIMIT 1
    ) ON true
)
SELECT * FROM touched LEFT JOIN LATERAL (
    SELECT
        event_date AS delivery_date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(spend_krw) AS spend_krw, avg(frequency) AS frequency
    FROM ad_insights
    WHERE breakdown = 'base' AND ad_insights.ad_id = touched.ad_id
        AND (purchased_at + INTERVAL 9 HOUR)::DATE - event_date BETWEEN 1 AND 7
    GROUP BY event_date ORDER BY event_date DESC LIMIT 1
) ON true
