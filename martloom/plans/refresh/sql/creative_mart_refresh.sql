-- The rows of each creative mart.
SELECT table_name, 'OK' AS status, row_count
FROM (VALUES
    ('creative_catalog_load', (SELECT count(*) FROM {{creative_catalog}})),
    ('creative_performance', (SELECT count(*) FROM {{creative_performance}})),
    ('appeal_performance', (SELECT count(*) FROM {{appeal_performance}})),
    ('creative_fatigue', (SELECT count(*) FROM {{creative_fatigue}})),
    ('creative_demographics', (SELECT count(*) FROM {{creative_demographics}})),
    ('creative_placement', (SELECT count(*) FROM {{creative_placement}})),
    ('creative_region', (SELECT count(*) FROM {{creative_region}})),
    ('landing_performance', (SELECT count(*) FROM {{landing_performance}})),
    ('image_download_queue', (SELECT count(*) FROM {{image_download_queue}}))
) tables(table_name, row_count)
