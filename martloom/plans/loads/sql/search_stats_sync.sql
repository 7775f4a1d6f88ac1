-- The statistics after all fetches have replaced their ranges.
WITH fetched AS (
    SELECT * EXCLUDE (report_id, row_level) FROM {{search_report_rows}}
),
batches AS (
    SELECT fetched_at, list(DISTINCT brand) AS brands, min(event_date) AS first_day, max(event_date) AS last_day
    FROM fetched
    GROUP BY ALL
)
SELECT * EXCLUDE (fetched_at)
FROM (SELECT *, TIMESTAMP '-infinity' AS fetched_at FROM search_stats UNION ALL BY NAME FROM fetched) r
WHERE event_date >= '2025-01-02' AND NOT EXISTS (
    FROM batches b WHERE b.fetched_at > r.fetched_at AND brand IN brands AND event_date BETWEEN first_day AND last_day
)
