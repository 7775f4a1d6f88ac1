-- Last week's ten best age and gender audiences.
WITH cells AS (
    SELECT
        age_bracket, gender,
        sum(spend_krw) AS spend_krw,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue,
        sum(meta_purchase_value) / sum(spend_krw) AS roas
    FROM ad_insights
    WHERE breakdown = 'demo' AND event_date BETWEEN '2025-06-24' AND '2025-06-30'
        AND age_bracket NOT IN ('', 'unknown') AND gender NOT IN ('', 'unknown')
    GROUP BY ALL
)
SELECT
    age_bracket, gender, (rank() OVER (ORDER BY roas DESC, age_bracket, gender))::INTEGER AS place,
    spend_krw, purchases, revenue, roas,
    CASE WHEN roas >= 1 THEN 'EXPAND' WHEN roas >= 0.6 THEN 'KEEP' ELSE 'ISOLATE' END AS proposal,
    roas >= 0.8 AS test_candidate
FROM cells
WHERE spend_krw >= 5000
QUALIFY place <= 10
