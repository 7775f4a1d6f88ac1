-- Each campaign against the leader of its type.
WITH campaigns AS (
    SELECT
        *,
        ['cost_krw', 'revenue', 'roas', 'impressions', 'clicks', 'ctr_pct', 'cpc_krw', 'conversions', 'cvr_pct']
            AS names,
        [cost_krw, revenue, roas, impressions, clicks, ctr_pct, -cpc_krw, conversions, cvr_pct] AS merits,
        rank() OVER (PARTITION BY campaign_type ORDER BY revenue DESC, campaign_name) = 1 AS leads
    FROM {{campaign_rollup}}
    WHERE level = 'campaign'
)
SELECT
    c.campaign_name,
    l.campaign_name AS leader_name,
    list_filter(c.names, lambda name, i: c.merits[i] > l.merits[i]) AS campaign_wins,
    list_filter(c.names, lambda name, i: c.merits[i] < l.merits[i]) AS leader_wins,
    if(l.roas < c.roas, l.campaign_name, c.campaign_name) AS move_from,
    if(l.roas < c.roas, l.cost_krw, c.cost_krw) * 0.3 * abs(c.roas - l.roas) AS projected_gain
FROM campaigns c JOIN campaigns l USING (campaign_type)
WHERE l.leads AND NOT c.leads
