-- The latest day's ROAS and changes, with 0 for whatever is undefined.
SELECT
    coalesce(last(roas ORDER BY event_date), 0) AS roas,
    coalesce(last(rev_dod ORDER BY event_date), 0) AS rev_dod,
    coalesce(last(rev_wow ORDER BY event_date), 0) AS rev_wow,
    coalesce(last(cost_dod ORDER BY event_date), 0) AS cost_dod
FROM {{search_daily_changes}}
