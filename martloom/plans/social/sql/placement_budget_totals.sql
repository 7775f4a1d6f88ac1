-- The account before and after the budget plan.
WITH totals AS (
    SELECT
        coalesce(sum(spend_krw), 0) AS spend_krw,
        coalesce(sum(new_spend), 0) AS new_spend,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(new_revenue), 0) AS new_revenue,
        coalesce(sum(purchases), 0)::BIGINT AS purchases
    FROM {{placement_budget_plan}}
)
SELECT
    *,
    coalesce(revenue / nullif(spend_krw, 0), 0) AS roas,
    coalesce(new_revenue / nullif(new_spend, 0), 0) AS new_roas,
    round(round(coalesce(purchases * new_revenue / nullif(revenue, 0), 0), 9))::BIGINT AS new_purchases
FROM totals
