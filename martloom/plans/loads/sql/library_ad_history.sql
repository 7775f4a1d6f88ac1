-- The versions of every third-party ad.
WITH sightings AS (
    SELECT id AS ad_id, make_timestamp(epoch_us(fetched_at)) AS seen_at, {
        'page_name': page_name,
        'delivery_start': ad_delivery_start_time,
        'delivery_stop': ad_delivery_stop_time,
        'bodies': ad_creative_bodies,
        'titles': ad_creative_link_titles
    } AS state
    FROM library_hits
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY hit_id) = 1
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY ad_id ORDER BY seen_at) AS changed FROM sightings
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY ad_id ORDER BY seen_at))::INT AS version FROM changes
),
versions AS (
    SELECT ad_id, version, state, min(seen_at) AS valid_from, max(seen_at) AS last_seen_at, count(*) AS sightings
    FROM numbered GROUP BY ALL
)
SELECT
    ad_id, version, valid_from, lead(valid_from) OVER (PARTITION BY ad_id ORDER BY version) AS valid_to,
    last_seen_at, sightings, state.*, state.delivery_stop IS NULL AS is_active
FROM versions
