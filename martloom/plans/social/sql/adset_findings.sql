-- Findings in ad sets with at least two current ads.
WITH weeks AS (FROM {{creative_rollup}}),
compared AS (
    SELECT c.*, p.spend_krw AS previous_spend, if(p.ga_roas > 0, (c.ga_roas / p.ga_roas - 1) * 100, NULL) AS change
    FROM (FROM weeks WHERE period = 'current') c
    LEFT JOIN (FROM weeks WHERE period = 'previous') p USING (level, entity_id)
),
ads AS (
    SELECT
        *,
        rank() OVER (PARTITION BY adset_id ORDER BY ga_roas DESC, id) = 1 AS best,
        min(ga_roas) OVER (PARTITION BY adset_id) AS lowest,
        spend_krw * 100 / nullif(sum(spend_krw) OVER (PARTITION BY adset_id), 0) AS share
    FROM compared JOIN (SELECT DISTINCT id, adset_id FROM social_ads) ON level = 'ad' AND id = entity_id
    QUALIFY count(*) OVER (PARTITION BY adset_id) >= 2
)
SELECT adset_id, finding, id AS ad_id, measure
FROM ads, LATERAL (VALUES
    ('ROAS_GAP', if(lowest > 0, ga_roas / lowest, NULL), best AND ga_roas > 0),
    ('UNDERFUNDED', share, best AND ga_roas > 0.5 AND share < 40),
    ('STOP', ga_roas, spend_krw > 50000 AND ga_roas < 0.2),
    ('FUNNEL_LEAK', ga_roas, spend_krw > 30000 AND ctr_pct > 3 AND ga_roas < 0.3),
    ('HIGH_FREQUENCY', frequency, spend_krw > 30000 AND round(frequency, 9) > 3),
    ('AD_UP', change, round(change, 9) > 30 AND spend_krw > 20000),
    ('AD_DOWN', change, round(change, 9) < -30 AND ga_roas > 0 AND previous_spend > 20000)
) findings(finding, measure, holds)
WHERE holds
UNION ALL
SELECT entity_id, if(change > 0, 'SET_UP', 'SET_DOWN'), NULL, change
FROM compared
WHERE level = 'adset' AND round(abs(change), 9) > 15 AND entity_id IN (SELECT adset_id FROM ads)
