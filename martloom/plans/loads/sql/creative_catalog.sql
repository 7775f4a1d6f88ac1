-- The flattened ad list.
SELECT DISTINCT
    id AS ad_id, name AS ad_name, status, effective_status,
    adset_id, adset.name AS adset_name, campaign_id, campaign.name AS campaign_name,
    creative.id AS creative_id,
    coalesce(nullif(creative.image_url, ''), nullif(creative.thumbnail_url, '')) AS image_url,
    creative.thumbnail_url AS thumbnail_url,
    creative.video_id AS video_id,
    creative.object_type AS object_type,
    coalesce(
        nullif(creative.body, ''),
        nullif(link.message, ''),
        nullif(video.message, ''),
        nullif(feed.bodies[1].text, '')
    ) AS body_text,
    coalesce(
        nullif(creative.title, ''),
        nullif(link.name, ''),
        nullif(video.title, ''),
        nullif(feed.titles[1].text, '')
    ) AS title_text,
    coalesce(
        nullif(link.description, ''),
        nullif(video.link_description, ''),
        nullif(feed.descriptions[1].text, '')
    ) AS description_text,
    coalesce(
        nullif(link.call_to_action.type, ''),
        nullif(video.call_to_action.type, ''),
        nullif(feed.call_to_action_types[1], '')
    ) AS call_to_action_type,
    coalesce(
        nullif(link.link, ''),
        nullif(link.call_to_action.value.link, ''),
        nullif(video.call_to_action.value.link, ''),
        nullif(feed.link_urls[1].website_url, '')
    ) AS landing_url
FROM (
    SELECT
        *,
        creative.object_story_spec.link_data AS link,
        creative.object_story_spec.video_data AS video,
        creative.asset_feed_spec AS feed
    FROM social_ads
)
