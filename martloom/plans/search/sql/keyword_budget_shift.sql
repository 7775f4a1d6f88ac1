-- The revenue from moving dead keywords' cost to the stars.
SELECT
    count(*) FILTER (dead) AS dead_keywords,
    count(*) FILTER (star) AS star_keywords,
    coalesce(sum(cost_30d) FILTER (dead), 0) AS wasted_cost,
    coalesce(sum(revenue_30d) FILTER (star), 0) AS star_revenue,
    coalesce(avg(roas) FILTER (star), 0) AS star_mean_roas,
    wasted_cost * star_mean_roas AS projected_revenue,
    coalesce(projected_revenue * 100 / nullif(star_revenue, 0), 0) AS uplift_pct
FROM (
    SELECT *, cost_30d > 3000 AND roas < 1 AS dead, roas >= 5 AND conversions_30d >= 2 AS star FROM {{keyword_grades}}
)
