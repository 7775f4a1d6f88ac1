-- The flat events of the final shards.
SELECT * EXCLUDE (outbound, device_category)
FROM {{site_events}}
WHERE shard NOT LIKE 'intraday%'
