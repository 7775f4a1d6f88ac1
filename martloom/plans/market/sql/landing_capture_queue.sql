-- Long-running market ads without a screenshot.
WITH longest AS (
    SELECT *, (row_number() OVER (ORDER BY running_days DESC, ad_id, landing_url, snapshot_url))::INTEGER AS place
    FROM market_ads
    WHERE ad_id IS NOT NULL AND is_active AND running_days >= 30 AND coalesce(landing_url, snapshot_url) IS NOT NULL
    QUALIFY place <= 50
)
SELECT place, ad_id, running_days, list_filter([landing_url, snapshot_url], lambda url: url LIKE 'http%') AS targets
FROM longest
WHERE 'landings/' || ad_id || '.png' NOT IN (SELECT file_path FROM stored_files WHERE size_bytes > 0)
