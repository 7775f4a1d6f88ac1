-- Landed social reports, with the text of each number that a load uses and the first fault found.
WITH bodies AS (
    SELECT *, if(regexp_matches(payload, '^\s*\{'), try_cast(payload AS JSON), NULL) AS body
    FROM social_reports
    WHERE report IN ('spend', 'base', 'demo', 'placement', 'region')
),
lists AS (
    SELECT
        *,
        body ->> 'ad_id' AS ad_id,
        if(regexp_full_match(body ->> 'date_start', '\d{4}-\d\d-\d\d'), try_cast(body ->> 'date_start' AS DATE), NULL)
            AS event_date,
        json_transform(body -> 'actions', '[{"action_type": "VARCHAR", "value": "VARCHAR"}]') AS actions,
        json_transform(body -> 'action_values', '[{"action_type": "VARCHAR", "value": "VARCHAR"}]') AS action_values
    FROM bodies
),
numbers AS (
    SELECT *, MAP {
        'impressions': [body ->> 'impressions'],
        'reach': [body ->> 'reach'],
        'clicks': [body ->> 'clicks'],
        'inline_link_clicks': [body ->> 'inline_link_clicks'],
        'frequency': [body ->> 'frequency'],
        'spend': [body ->> 'spend'],
        'cpc': [body ->> 'cpc'],
        'cpm': [body ->> 'cpm'],
        'ctr': [body ->> 'ctr'],
        'meta_purchases': [coalesce(
            list_filter(actions, lambda a: a.action_type = 'offsite_conversion.fb_pixel_purchase')[1],
            list_filter(actions, lambda a: a.action_type = 'onsite_web_purchase')[1]
        ).value],
        'meta_purchase_value': [coalesce(
            list_filter(action_values, lambda a: a.action_type = 'offsite_conversion.fb_pixel_purchase')[1],
            list_filter(action_values, lambda a: a.action_type = 'onsite_web_purchase')[1]
        ).value],
        'meta_add_to_cart': [list_filter(actions, lambda a: a.action_type = 'add_to_cart')[1].value],
        'meta_initiate_checkout': [list_filter(actions, lambda a: a.action_type = 'initiate_checkout')[1].value],
        'meta_view_content': [list_filter(actions, lambda a: a.action_type = 'view_content')[1].value],
        'video_p25': body ->> '$.video_p25_watched_actions[*].value',
        'video_p50': body ->> '$.video_p50_watched_actions[*].value',
        'video_p75': body ->> '$.video_p75_watched_actions[*].value',
        'video_p100': body ->> '$.video_p100_watched_actions[*].value',
        'video_avg_watch_sec': body ->> '$.video_avg_time_watched_actions[*].value'
    } AS texts
    FROM lists
)
SELECT
    *,
    CASE
        WHEN body IS NULL THEN 'not a complete JSON object'
        WHEN coalesce(ad_id, '') = '' THEN 'no ad_id'
        WHEN event_date IS NULL THEN 'no valid date_start'
        ELSE list_filter(map_entries(texts), lambda number:
            (report <> 'spend' OR number.key IN ('impressions', 'clicks', 'spend'))
            AND len(list_filter(number.value, lambda t: t <> '' AND NOT regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'))) >
                0
        )[1].key || ' is not a number'
    END AS reject_reason
FROM numbers
