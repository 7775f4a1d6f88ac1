-- The last week of the demographics mart in five cuts.
WITH cuts AS (
    SELECT
        CASE grouping(age_bracket, gender, region)
            WHEN 3 THEN 'age' WHEN 5 THEN 'gender' WHEN 1 THEN 'age_gender' WHEN 6 THEN 'region' ELSE 'overall'
        END AS cut,
        age_bracket, gender, country, region,
        sum(users)::BIGINT AS users,
        sum(sessions)::BIGINT AS sessions,
        sum(add_to_carts)::BIGINT AS add_to_carts,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue) AS revenue
    FROM (SELECT * FROM {{site_demographics}} QUALIFY max(event_date) OVER () - event_date < 7)
    GROUP BY GROUPING SETS ((age_bracket), (gender), (age_bracket, gender), (country, region), ())
    HAVING count(*) > 0
)
SELECT *, coalesce(purchases * 100 / nullif(users, 0), 0) AS cvr_user_pct, coalesce(revenue / nullif(purchases, 0), 0)
    AS aov
FROM cuts
QUALIFY cut <> 'region' OR rank() OVER (PARTITION BY cut ORDER BY users DESC, country, region) <= 10
