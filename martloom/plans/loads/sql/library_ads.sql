-- Every ad-library result, flattened.
WITH timed AS (
    SELECT
        *,
        ad_delivery_start_time AS delivery_start,
        ad_delivery_stop_time AS delivery_stop,
        coalesce(nullif(delivery_stop, ''), '2025-07-01') AS until,
        CASE
            WHEN regexp_full_match(delivery_start, '\d{4}-\d\d-\d\d') THEN try_cast(delivery_start || 'T00:00:00Z'
                AS TIMESTAMPTZ)
            WHEN regexp_matches(delivery_start, 'T.*(Z|[+-]\d\d:?\d\d)$') THEN try_cast(delivery_start AS TIMESTAMPTZ)
        END AS started,
        CASE
            WHEN regexp_full_match(until, '\d{4}-\d\d-\d\d') THEN try_cast(until || 'T00:00:00Z' AS TIMESTAMPTZ)
            WHEN regexp_matches(until, 'T.*(Z|[+-]\d\d:?\d\d)$') THEN try_cast(until AS TIMESTAMPTZ)
        END AS ended
    FROM library_hits
)
SELECT
    hit_id, search_kind, search_term, id AS ad_id, page_id, page_name, ad_creation_time, delivery_start, delivery_stop,
    floor((epoch(ended) - epoch(started)) / 86400)::BIGINT AS running_days,
    delivery_stop IS NULL AS is_currently_active,
    ad_snapshot_url AS snapshot_url,
    left(coalesce(array_to_string(ad_creative_bodies, ' | '), ''), 2000) AS body_text,
    left(coalesce(array_to_string(ad_creative_link_titles, ' | '), ''), 500) AS title_text,
    left(coalesce(array_to_string(ad_creative_link_descriptions, ' | '), ''), 1000) AS description_text,
    ad_creative_link_captions[1] AS landing_url,
    coalesce(array_to_string(publisher_platforms, ','), '') AS platforms,
    coalesce(array_to_string(languages, ','), '') AS languages,
    trunc(try_cast(impressions.lower_bound AS DOUBLE))::BIGINT AS impressions_lower,
    trunc(try_cast(impressions.upper_bound AS DOUBLE))::BIGINT AS impressions_upper,
    try_cast(spend.lower_bound AS DOUBLE) AS spend_lower,
    try_cast(spend.upper_bound AS DOUBLE) AS spend_upper,
    currency,
    to_json(coalesce(target_ages, []))::VARCHAR AS target_ages,
    target_gender
FROM timed
