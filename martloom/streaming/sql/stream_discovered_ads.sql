-- The third-party ads once all search results have arrived.
SELECT
    id AS ad_id,
    list(DISTINCT search_term ORDER BY search_term) AS matched_keywords,
    count(DISTINCT search_term) AS keyword_count,
    make_timestamp(epoch_us(min(fetched_at))) AS first_seen_at,
    make_timestamp(epoch_us(max(fetched_at))) AS last_seen_at,
    min(hit_id) AS first_hit_id,
    first(page_id ORDER BY hit_id) AS page_id,
    first(page_name ORDER BY hit_id) AS page_name,
    first(ad_delivery_start_time ORDER BY hit_id) AS delivery_start,
    first(ad_delivery_stop_time ORDER BY hit_id) IS NULL AS is_currently_active
FROM library_hits
WHERE search_kind = 'keyword'
GROUP BY id
