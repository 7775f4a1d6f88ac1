-- The last week's top twenty interests of each type.
WITH interests AS (
    SELECT
        interest_type,
        if(interest_value = '', 'unknown', interest_value) AS interest_value,
        sum(users)::BIGINT AS users,
        sum(sessions)::BIGINT AS sessions,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue) AS revenue,
        coalesce(avg(purchases * 100 / nullif(users, 0)), 0) AS cvr_user_pct,
        coalesce(avg(revenue / nullif(purchases, 0)), 0) AS aov
    FROM (SELECT * FROM {{interest_affinity}} QUALIFY max(event_date) OVER () - event_date < 7)
    GROUP BY 1, 2
),
remaining AS (
    SELECT * FROM interests QUALIFY interest_value <> 'unknown' OR count(*) OVER (PARTITION BY interest_type) = 1
)
SELECT
    interest_type,
    (rank() OVER (PARTITION BY interest_type ORDER BY users DESC, interest_value))::INTEGER AS place,
    * EXCLUDE (interest_type),
    coalesce(users * 100 / nullif(sum(users) OVER (PARTITION BY interest_type), 0), 0) AS user_share_pct
FROM remaining
QUALIFY place <= 20
