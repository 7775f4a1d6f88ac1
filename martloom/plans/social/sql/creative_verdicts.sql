-- Each current ad judged within its ad set.
WITH ads AS (
    SELECT
        id AS ad_id, adset_id, period, spend_krw, ga_roas,
        spend_krw >= 10000 AND count(*) OVER peers >= 2 AS judged,
        judged AND ga_roas >= 0.5 AND ga_roas = max(ga_roas) OVER peers AS wins
    FROM {{creative_rollup}} JOIN (SELECT DISTINCT id, adset_id FROM social_ads) ON level = 'ad' AND id = entity_id
    WINDOW peers AS (PARTITION BY adset_id, period)
)
SELECT
    ad_id, c.adset_id, c.spend_krw, c.ga_roas, p.ga_roas AS previous_ga_roas,
    CASE
        WHEN NOT c.judged THEN NULL
        WHEN c.wins AND NOT p.wins THEN 'REBOUND'
        WHEN p.wins AND c.ga_roas < 0.3 THEN 'DECLINING'
        WHEN c.wins THEN 'WINNER'
        WHEN c.spend_krw > 50000 AND c.ga_roas < 0.2 THEN 'LOSER'
        ELSE 'MONITOR'
    END AS verdict
FROM (FROM ads WHERE period = 'current') c LEFT JOIN (FROM ads WHERE period = 'previous') p USING (ad_id)
