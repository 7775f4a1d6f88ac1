-- The ads of the watched pages.
SELECT
    hit_id, competitor_name, ad_id, page_id, page_name, ad_creation_time, delivery_start, delivery_stop,
    running_days, is_currently_active, snapshot_url, body_text, title_text, description_text, platforms,
    impressions_lower AS impressions_lower_bound,
    impressions_upper AS impressions_upper_bound,
    spend_lower AS spend_lower_bound,
    spend_upper AS spend_upper_bound,
    currency, target_ages, target_gender
FROM {{library_ads}}
JOIN (
    SELECT pattern AS search_term, arg_min(label, rule_id) AS competitor_name
    FROM lookup_rules
    WHERE rule_set = 'competitor_page'
    GROUP BY ALL
) USING (search_term)
WHERE search_kind = 'page'
