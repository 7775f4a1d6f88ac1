-- The delivery history with the latest fetches laid over it.
WITH loaded AS (SELECT * EXCLUDE (report_id) FROM {{ad_insights_load}})
SELECT * EXCLUDE (date_end) FROM ad_insights ANTI JOIN loaded USING (breakdown, event_date, ad_id)
UNION ALL BY NAME
FROM loaded
