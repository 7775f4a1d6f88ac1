-- Five lists of worn ads.
SELECT
    list_name,
    (rank() OVER (PARTITION BY list_name ORDER BY measure * direction, ad_id))::INTEGER AS place,
    ad_id,
    measure,
    fatigue_grade,
    CASE
        WHEN fatigue_grade = 'HIGH' OR signal_count >= 4 THEN 'REPLACE'
        WHEN signal_count >= 3 THEN 'ROTATE'
        WHEN fatigue_grade IN ('MEDIUM', 'LOW') THEN 'WATCH'
        ELSE 'KEEP'
    END AS action
FROM {{creative_fatigue}}, LATERAL (VALUES
    ('critical', 3, -1, fatigue_score::DOUBLE, fatigue_grade = 'CRITICAL'),
    ('ctr_fall', 3, 1, round(ctr_change_pct, 9), round(ctr_change_pct, 9) <= -40 AND r7_spend > 50000),
    ('cpc_rise', 3, -1, round(cpc_change_pct, 9), round(cpc_change_pct, 9) >= 50 AND r7_spend > 50000),
    ('worst_ctr', 15, 1, round(ctr_change_pct, 9), life_spend > 10000),
    ('top_score', 15, -1, fatigue_score, true)
) lists(list_name, size, direction, measure, eligible)
WHERE eligible AND measure IS NOT NULL
QUALIFY place <= size
