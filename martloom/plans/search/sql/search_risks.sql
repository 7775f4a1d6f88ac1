-- Six checks of the search account.
WITH campaigns AS (FROM {{campaign_rollup}} WHERE level = 'campaign'),
account AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(cost_30d) FILTER (cost_30d > 3000 AND k.roas < 1) * 100 / nullif(sum(cost_30d), 0), 0)
            FROM {{keyword_grades}} k
        ) AS wasted,
        (SELECT coalesce(max(revenue) * 100 / nullif(sum(revenue), 0), 0) FROM campaigns) AS largest,
        (SELECT count(*) FROM campaigns c WHERE cpc_krw > 5000 AND c.roas < 2) AS expensive
    FROM {{latest_search_day}}
)
SELECT risks.*
FROM account, LATERAL (VALUES
    ('REVENUE_DROP', 'CRITICAL', rev_dod, rev_dod < -20),
    ('WASTED_SPEND', 'HIGH', wasted, wasted > 15),
    ('CONCENTRATION', 'HIGH', largest, largest > 50),
    ('LOW_ROAS', 'HIGH', roas, roas > 0 AND roas < 2),
    ('COST_OUTRUNS_REVENUE', 'MEDIUM', cost_dod, cost_dod > 30 AND cost_dod > rev_dod),
    ('EXPENSIVE_CLICKS', 'MEDIUM', expensive, expensive > 0)
) risks(risk, level, measure, fired)
