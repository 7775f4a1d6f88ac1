-- Last week's budget reallocated between placements.
WITH placements AS (
    SELECT
        publisher_platform || ' - ' || platform_position AS placement,
        sum(spend_krw) AS spend_krw,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue,
        coalesce(sum(meta_purchase_value) / nullif(sum(spend_krw), 0), 0) AS roas
    FROM ad_insights
    WHERE breakdown = 'placement' AND event_date BETWEEN '2025-06-24' AND '2025-06-30'
        AND publisher_platform <> '' AND platform_position <> '' AND NOT contains(placement, 'unknown')
    GROUP BY ALL
),
planned AS (
    SELECT
        *,
        CASE
            WHEN spend_krw >= 5000 AND purchases = 0 AND roas < 0.1 THEN 'EXCLUDE'
            WHEN spend_krw >= 5000 AND roas < 0.3 AND purchases <= 1 THEN 'CUT'
            WHEN spend_krw >= 100000 AND roas >= 0.6 AND purchases >= 3 THEN 'BOOST'
            ELSE 'HOLD'
        END AS action,
        (CASE action WHEN 'EXCLUDE' THEN 0 WHEN 'CUT' THEN 0.5 WHEN 'BOOST' THEN 1.2 ELSE 1 END)::DOUBLE AS factor
    FROM placements
),
shared AS (
    SELECT
        *,
        if(action = 'BOOST', sum(spend_krw - spend_krw * factor) OVER () / count(*) OVER (PARTITION BY action), 0)
            AS share
    FROM planned
)
SELECT * EXCLUDE (share), spend_krw * factor + share AS new_spend, revenue * factor + share * roas * 0.9 AS new_revenue
FROM shared
