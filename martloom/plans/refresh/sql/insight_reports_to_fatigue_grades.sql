-- Fatigue over the updated delivery, beside that over the given one.
WITH updated AS (FROM {{merged_ad_insights}})
SELECT
    ad_id, n.ad_name, n.life_spend, n.r7_spend, n.ctr_change_pct, n.life_ga_roas, n.fatigue_score, n.fatigue_grade,
    o.r7_spend AS previous_r7_spend,
    o.fatigue_score AS previous_score,
    o.fatigue_grade AS previous_grade,
    n.fatigue_grade IS DISTINCT FROM o.fatigue_grade AS grade_changed
FROM (WITH ad_insights AS (FROM updated) FROM {{creative_fatigue}}) n
FULL JOIN {{creative_fatigue}} o USING (ad_id)
