-- Ages, genders, placements and regions by last week's ROAS.
WITH segments AS (
    SELECT
        dimension,
        segment,
        sum(spend_krw) AS spend_krw,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(meta_purchases)::BIGINT AS purchases,
        sum(meta_purchase_value) AS revenue
    FROM ad_insights, LATERAL (VALUES
        ('demo', 'age', coalesce(age_bracket, 'unknown')),
        ('demo', 'gender', coalesce(gender, 'unknown')),
        ('placement', 'placement',
            coalesce(publisher_platform, 'unknown') || ' - ' || coalesce(platform_position, 'unknown')),
        ('region', 'region', coalesce(region, 'unknown'))
    ) cuts(taken_from, dimension, segment)
    WHERE breakdown = taken_from AND event_date BETWEEN '2025-06-24' AND '2025-06-30'
        AND segment NOT IN ('', 'unknown - unknown')
        AND NOT (breakdown = 'demo' AND age_bracket IS NULL AND gender IS NULL)
    GROUP BY ALL
)
SELECT
    *,
    revenue / spend_krw AS roas,
    coalesce(clicks * 100 / nullif(impressions, 0), 0) AS ctr_pct,
    (rank() OVER (PARTITION BY dimension ORDER BY revenue / spend_krw DESC, segment))::INTEGER AS roas_rank
FROM segments
WHERE spend_krw >= if(dimension IN ('age', 'gender'), 5000, 3000)
