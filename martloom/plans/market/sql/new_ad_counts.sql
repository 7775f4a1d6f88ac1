-- Third-party ads by state and debut, per page and for the market.
WITH timed AS (
    SELECT *, ad_delivery_start_time AS stated, CASE
        WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d') THEN try_cast(stated || 'T00:00:00Z' AS TIMESTAMPTZ)
        WHEN regexp_matches(stated, 'T.*(Z|[+-]\d\d:?\d\d)$') THEN try_cast(stated AS TIMESTAMPTZ)
    END AS started
    FROM library_hits
),
ads AS (
    SELECT
        page_id,
        ad_delivery_stop_time IS NULL AS active,
        min(least(epoch_us(fetched_at), epoch_us(started))) OVER (PARTITION BY id) AS first_known,
        (make_timestamp(first_known) + INTERVAL 9 HOUR)::DATE AS debut
    FROM timed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, hit_id) = 1
)
SELECT
    if(grouping(page_id) = 1, 'market', 'page') AS level,
    page_id,
    count(*) AS ads,
    count(*) FILTER (active) AS active_ads,
    count(*) FILTER (NOT active) AS stopped_ads,
    count(*) FILTER (debut = '2025-07-01') AS new_today,
    count(*) FILTER (debut BETWEEN '2025-06-25' AND '2025-07-01') AS new_this_week
FROM ads
GROUP BY ROLLUP (page_id)
HAVING count(*) > 0
