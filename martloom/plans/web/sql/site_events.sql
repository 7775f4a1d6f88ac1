-- The flat events of all shards, provisional ones included.
SELECT
    shard,
    event_name,
    user_pseudo_id,
    make_timestamp(event_timestamp) AS event_time,
    make_timestamp(user_first_touch_timestamp) AS first_touch_time,
    (make_timestamp(event_timestamp) + INTERVAL 9 HOUR)::DATE AS local_date,
    strptime(event_date, '%Y%m%d')::DATE AS event_date,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
    list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
    list_filter(event_params, lambda p: p.key = 'percent_scrolled')[1].value.int_value AS percent_scrolled,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
    list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
    list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS utm_source,
    list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS utm_medium,
    list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS utm_content,
    coalesce(list_filter(user_properties, lambda p: p.key = 'age_bracket')[1].value.string_value, 'unknown')
        AS age_bracket,
    coalesce(list_filter(user_properties, lambda p: p.key = 'gender')[1].value.string_value, 'unknown') AS gender,
    coalesce(list_filter(user_properties, lambda p: p.key = 'affinity_category')[1].value.string_value, 'unknown')
        AS affinity_category,
    coalesce(list_filter(user_properties, lambda p: p.key = 'in_market_segment')[1].value.string_value, 'unknown')
        AS in_market_segment,
    coalesce(list_filter(user_properties, lambda p: p.key = 'life_event')[1].value.string_value, 'unknown')
        AS life_event,
    coalesce(e.device.category, 'unknown') AS device,
    coalesce(geo.country, 'unknown') AS country,
    coalesce(geo.region, 'unknown') AS region,
    coalesce(traffic_source.source, '(direct)') AS source,
    coalesce(traffic_source.medium, '(none)') AS medium,
    coalesce(traffic_source.name, '(not set)') AS campaign,
    ecommerce.purchase_revenue AS revenue_krw,
    ecommerce.purchase_revenue_in_usd AS revenue_usd,
    ecommerce.total_item_quantity AS units,
    list_filter(event_params, lambda p: p.key = 'outbound')[1].value.string_value AS outbound,
    e.device.category AS device_category
FROM web_events e
