-- One row per ad found by keyword.
WITH first_per_keyword AS (
    FROM {{library_ads}}
    WHERE search_kind = 'keyword'
    QUALIFY hit_id = min(hit_id) OVER (PARTITION BY ad_id, search_term)
),
keywords AS (
    SELECT min(hit_id) AS hit_id, string_agg(search_term, ',' ORDER BY hit_id) AS matched_keywords, count(*)
        AS keyword_count
    FROM first_per_keyword
    GROUP BY ad_id
)
SELECT
    ad_id, page_id, page_name, matched_keywords, keyword_count, delivery_start, delivery_stop,
    if(running_days < 0, 0, running_days) AS running_days,
    is_currently_active, snapshot_url, body_text, title_text, description_text, landing_url, platforms, languages,
    impressions_lower, impressions_upper, spend_lower, spend_upper, currency
FROM first_per_keyword JOIN keywords USING (hit_id)
