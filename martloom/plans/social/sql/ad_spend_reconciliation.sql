-- Each ad-day of base delivery against the three breakdowns and the spend table.
WITH sides AS (
    SELECT breakdown AS view_name, event_date, ad_id, count(*) AS n, sum(spend_krw) AS spend,
        sum(impressions)::BIGINT AS impressions
    FROM (
        SELECT breakdown, event_date, ad_id, spend_krw, impressions FROM ad_insights
        UNION ALL
        SELECT 'spend', event_date, ad_id, spend_krw::DOUBLE, impressions FROM ad_spend WHERE platform = 'meta'
    )
    GROUP BY ALL
),
spans AS (
    SELECT view_name, min(event_date) AS first_day, max(event_date) AS last_day FROM sides GROUP BY ALL
),
base AS (
    SELECT * REPLACE (unnest(['demo', 'placement', 'region', 'spend']) AS view_name) FROM sides WHERE view_name = 'base'
),
pairs AS (
    SELECT
        view_name, event_date, ad_id, coalesce(base.n, 0) AS base_rows, coalesce(other.n, 0) AS view_rows,
        base.spend AS base_spend_krw, other.spend AS view_spend_krw,
        base.impressions AS base_impressions, other.impressions AS view_impressions
    FROM base FULL JOIN (FROM sides WHERE view_name <> 'base') other USING (view_name, event_date, ad_id)
)
SELECT *, CASE
    WHEN base_rows = 0 THEN 'MISSING_IN_BASE'
    WHEN view_rows = 0 THEN 'MISSING_IN_VIEW'
    WHEN 100 * abs(view_spend_krw - base_spend_krw)::DECIMAL(28, 6) > abs(base_spend_krw)::DECIMAL(28, 6)
        THEN 'DIFFERENT'
    ELSE 'MATCH'
END AS status
FROM pairs
WHERE 2 = (
    SELECT count(*) FROM spans
    WHERE spans.view_name IN ('base', pairs.view_name) AND event_date BETWEEN first_day AND last_day
)
