-- The three standing searches of the fatigue mart.
WITH ads AS (
    SELECT ad_id, ad_name, fatigue_grade, fatigue_score, r7_spend, running_days, r7_freq, ctr_change_pct
    FROM {{creative_fatigue}}
),
found AS (
    SELECT 'all' AS search_name, -fatigue_score AS sort_key, * FROM ads
    UNION ALL
    SELECT 'critical', ctr_change_pct, * FROM ads WHERE fatigue_grade = 'CRITICAL'
    UNION ALL
    SELECT 'healthy_stills', -r7_spend, * FROM ads WHERE fatigue_grade = 'HEALTHY' AND contains(lower(ad_name), 'still')
)
SELECT
    search_name,
    (rank() OVER (PARTITION BY search_name ORDER BY round(coalesce(sort_key, 0), 7), ad_id))::INTEGER AS place,
    * EXCLUDE (search_name, sort_key)
FROM found
