-- The keywords whose revenue rose and fell most.
WITH trends AS (
    SELECT DISTINCT ON (keyword, campaign_name) keyword, campaign_name, 'trend' AS basis, revenue, rev_wow AS change_pct
    FROM {{keyword_series}}
    ORDER BY event_date DESC, campaign_type DESC
),
dated AS (
    SELECT *, dense_rank() OVER (ORDER BY event_date DESC) AS age
    FROM search_stats
    WHERE event_date BETWEEN '2025-04-02' AND '2025-07-01'
),
sums AS (
    SELECT
        keyword, campaign_name,
        sum(if(age <= 7, conversion_value, 0)) AS revenue,
        sum(if(age BETWEEN 8 AND 14, conversion_value, 0)) AS earlier
    FROM dated
    WHERE keyword <> ''
    GROUP BY ALL
),
candidates AS (
    FROM trends
    UNION ALL
    SELECT keyword, campaign_name, 'sums', revenue, coalesce(round((revenue - earlier) * 100 / nullif(earlier, 0), 9),
        100)
    FROM sums
    WHERE revenue >= 1000 OR earlier >= 1000
)
SELECT
    if(change_pct > 0, 'RISING', 'FALLING') AS direction,
    (rank() OVER (PARTITION BY change_pct > 0 ORDER BY abs(change_pct) DESC, keyword, campaign_name))::INTEGER AS place,
    *
FROM candidates
WHERE abs(change_pct) > 5 AND basis = if(
    (SELECT count(*) FROM trends WHERE change_pct <> 0) < 5 AND (SELECT max(age) FROM dated) >= 14, 'sums', 'trend'
)
QUALIFY place <= 10
