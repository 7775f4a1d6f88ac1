-- The rows of each market mart.
SELECT table_name, 'OK' AS status, row_count
FROM (VALUES
    ('competitor_ads_load', (SELECT count(*) FROM {{competitor_ads_load}})),
    ('discovered_ads_load', (SELECT count(*) FROM {{discovered_ads_load}})),
    ('competitor_winners', (SELECT count(*) FROM {{competitor_winners}})),
    ('market_winners', (SELECT count(*) FROM {{market_winners}})),
    ('appeal_gap', (SELECT count(*) FROM {{appeal_gap}})),
    ('landing_capture_queue', (SELECT count(*) FROM {{landing_capture_queue}}))
) tables(table_name, row_count)
