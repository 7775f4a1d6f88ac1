-- Each ad's UTM tags.
WITH pieces AS (
    SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS nth
    FROM (SELECT id, string_split(coalesce(nullif(url_tags, ''), creative.url_tags, ''), '&') AS pieces FROM social_ads)
),
tags AS (
    SELECT
        id,
        nth,
        regexp_extract(piece, '(?s)^[\s\pZ]*([^=]*?)[\s\pZ]*=[\s\pZ]*(.*?)[\s\pZ]*$', ['key', 'value']) AS tag
    FROM pieces
)
SELECT
    id AS ad_id,
    coalesce(arg_max(tag.value, nth) FILTER (lower(tag.key) = 'utm_source'), 'facebook') AS utm_source,
    coalesce(arg_max(tag.value, nth) FILTER (lower(tag.key) = 'utm_medium'), 'cpc') AS utm_medium,
    coalesce(arg_max(tag.value, nth) FILTER (lower(tag.key) = 'utm_campaign'), '') AS utm_campaign
FROM tags
GROUP BY id
