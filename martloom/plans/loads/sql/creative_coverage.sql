-- How many ads have each part of their copy.
SELECT
    count(*) AS ads,
    count(body_text) AS with_body,
    count(title_text) AS with_title,
    count(call_to_action_type) AS with_call_to_action
FROM {{creative_catalog}}
