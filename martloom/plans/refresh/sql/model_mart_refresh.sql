-- The rows of each model mart, which do not depend on the fitted models.
SELECT table_name, 'OK' AS status, row_count
FROM (VALUES
    ('user_rfm', (SELECT count(*) FROM {{user_rfm}})),
    ('revenue_anomalies', (SELECT coalesce(max(event_date) - min(event_date) + 1, 0) FROM {{daily_revenue_by_source}})),
    ('user_clusters', (SELECT count(*) FROM {{buyer_features}})),
    ('purchase_propensity', (
        SELECT count(*)
        FROM (
            SELECT user_pseudo_id, session_id
            FROM {{site_events}}
            WHERE shard = '20250630'
            GROUP BY ALL
            HAVING NOT bool_or(event_name = 'purchase')
        )
    ))
) tables(table_name, row_count)
