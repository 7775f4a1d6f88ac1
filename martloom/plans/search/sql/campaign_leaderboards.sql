-- Five lists of campaigns.
SELECT
    list_name,
    (rank() OVER (PARTITION BY list_name ORDER BY measure * direction, campaign_name))::INTEGER AS place,
    campaign_name, measure, cost_krw, roas
FROM {{campaign_rollup}}, LATERAL (VALUES
    ('top_roas', 10, -1, roas, cost_krw > 5000),
    ('top_cpc', 10, -1, cpc_krw, cost_krw > 3000 AND cpc_krw > 2000),
    ('low_cvr', 10, 1, cvr_pct, clicks > 50),
    ('top_cvr', 5, -1, cvr_pct, clicks > 50),
    ('top_cost', 8, -1, cost_krw, true)
) lists(list_name, size, direction, measure, eligible)
WHERE level = 'campaign' AND eligible
QUALIFY place <= size
