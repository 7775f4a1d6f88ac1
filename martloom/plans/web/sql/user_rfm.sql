-- Value, quintiles and segment of every buyer.
WITH buyers AS (
    SELECT
        user_pseudo_id,
        min(local_date) AS first_purchase_date,
        max(local_date) AS last_purchase_date,
        (max(max(local_date)) OVER () - max(local_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        round(sum(revenue_usd)::DECIMAL(30, 9), 2)::DOUBLE AS monetary_ltv,
        round(avg(revenue_usd)::DECIMAL(30, 9), 2)::DOUBLE AS avg_order_value
    FROM {{flatten_events}}
    WHERE event_name = 'purchase' AND revenue_usd IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT
    *,
    (ntile(5) OVER (ORDER BY recency_days, user_pseudo_id NULLS FIRST))::INTEGER AS r_score,
    (ntile(5) OVER (ORDER BY frequency DESC, user_pseudo_id NULLS FIRST))::INTEGER AS f_score,
    (ntile(5) OVER (ORDER BY monetary_ltv DESC, user_pseudo_id NULLS FIRST))::INTEGER AS m_score,
    r_score + f_score + m_score AS rfm_total_score,
    CASE
        WHEN greatest(r_score, f_score, m_score) <= 2 THEN 'Champions'
        WHEN greatest(f_score, m_score) <= 2 THEN 'Loyal Customers'
        WHEN r_score <= 2 AND frequency = 1 THEN 'New Customer'
        WHEN least(r_score, f_score, m_score) >= 4 THEN 'Lost'
        ELSE 'Regular'
    END AS rfm_segment
FROM buyers
