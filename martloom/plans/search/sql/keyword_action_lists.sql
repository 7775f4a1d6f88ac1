-- Six lists of keywords to act on.
WITH listed AS (
    SELECT
        *,
        rank() OVER (
            PARTITION BY list_name
            ORDER BY measure DESC, keyword, campaign_name, adgroup_name NULLS FIRST, brand, campaign_type
        ) AS nth
    FROM (SELECT * REPLACE (coalesce(roas, 0) AS roas) FROM {{keyword_grades}}), LATERAL (VALUES
        ('STAR', 15, revenue_30d, roas >= 5 AND conversions_30d >= 2),
        ('HEALTHY', 15, revenue_30d, roas >= 2 AND roas < 5),
        ('DEAD', 15, cost_30d, cost_30d > 3000 AND roas < 1),
        ('LOSING', 15, cost_30d, cost_30d > 3000 AND roas >= 1 AND roas < 2),
        ('HIGH_CPC', 5, cpc_krw, cpc_krw > 3000 AND roas < 3),
        ('LOW_CVR', NULL, NULL, clicks_30d > 50 AND conversions_30d * 50 < clicks_30d)
    ) lists(list_name, size, measure, eligible)
    WHERE eligible
    QUALIFY size IS NULL OR nth <= size
)
SELECT
    list_name, if(size IS NULL, NULL, nth)::INTEGER AS place,
    brand, campaign_type, campaign_name, adgroup_name, keyword, cost_30d, revenue_30d, roas,
    sum(cost_30d) OVER (PARTITION BY list_name) AS list_cost,
    sum(revenue_30d) OVER (PARTITION BY list_name) AS list_revenue
FROM listed
