-- Ads and spend per fatigue grade and score band.
SELECT
    kind, bucket, count(ad_id) AS ads,
    coalesce(sum(life_spend), 0) AS life_spend,
    coalesce(sum(r7_spend), 0) AS r7_spend
FROM (
    SELECT 'grade' AS kind, unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'HEALTHY', 'NO_SPEND']) AS bucket
    UNION ALL
    SELECT 'score', unnest(['0-19', '20-39', '40-59', '60-79', '80-100'])
)
LEFT JOIN {{creative_fatigue}}
    ON bucket = replace(fatigue_grade, 'LOW_SPEND', 'NO_SPEND')
    OR fatigue_score BETWEEN try_cast(split_part(bucket, '-', 1) AS INT) AND try_cast(split_part(bucket, '-', 2) AS INT)
GROUP BY ALL
