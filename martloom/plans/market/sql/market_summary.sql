-- Grades, the winners' themes and neglected themes.
WITH winners AS (FROM {{market_winners}}),
gaps AS (SELECT *, market_ad_count * 100 / nullif(sum(market_ad_count) OVER (), 0) AS share FROM {{appeal_gap}}),
items AS (
    SELECT 'grade' AS section, winner_grade AS item, count(*) AS ads FROM winners GROUP BY winner_grade
    UNION ALL
    SELECT 'winner_tag', tag, count(*)
    FROM (SELECT unnest(appeal_tags) AS tag FROM winners WHERE winner_grade IN ('SUPER_WINNER', 'WINNER'))
    GROUP BY tag
    UNION ALL
    SELECT lower(gap_status), appeal_tag, market_ad_count
    FROM gaps
    WHERE gap_status = 'UNDERUSED' OR (gap_status = 'UNTOUCHED' AND share > 10)
)
SELECT *, (rank() OVER (PARTITION BY section ORDER BY ads DESC, item))::INTEGER AS place
FROM items
QUALIFY section = 'grade' OR place <= if(section = 'winner_tag', 3, 5)
