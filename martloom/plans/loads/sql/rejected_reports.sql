-- The landed social reports that cannot be loaded.
SELECT make_timestamp(epoch_us(fetched_at)) AS fetched_at, report_id, report, reject_reason, payload
FROM {{social_records}}
QUALIFY reject_reason IS NOT NULL AND (report = 'spend' OR fetched_at = max(fetched_at) OVER (PARTITION BY report))
