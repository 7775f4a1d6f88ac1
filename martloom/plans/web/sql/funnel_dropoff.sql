-- Sessions per local day and step of the purchase, payment-method and login funnels.
WITH firsts AS (
    SELECT
        local_date AS event_date,
        min(event_time) FILTER (event_name = 'view_item') AS viewed,
        min(event_time) FILTER (event_name = 'add_to_cart') AS carted,
        min(event_time) FILTER (event_name = 'begin_checkout') AS checked_out,
        min(event_time) FILTER (event_name = 'purchase') AS bought,
        min(event_time) FILTER (event_name = 'login_prompt_view') AS prompted,
        min(event_time) FILTER (event_name = 'login_method_select') AS chose,
        if(bool_or(event_name = 'naverpay_start'), 'naverpay', 'general') AS payment
    FROM {{flatten_events}}
    WHERE event_name IN (
        'view_item', 'add_to_cart', 'begin_checkout', 'naverpay_start', 'purchase',
        'login_prompt_view', 'login_method_select'
    )
    GROUP BY local_date, user_pseudo_id, session_id
),
counts AS (
    SELECT event_date, funnel_type, segment, step_number, step_name, count(*) FILTER (reached) AS sessions
    FROM firsts, LATERAL (VALUES
        ('main_funnel', 'all', 1, 'view_item', viewed IS NOT NULL),
        ('main_funnel', 'all', 2, 'add_to_cart', viewed <= carted),
        ('main_funnel', 'all', 3, 'begin_checkout', carted BETWEEN viewed AND checked_out),
        ('main_funnel', 'all', 4, 'purchase', carted BETWEEN viewed AND checked_out AND checked_out <= bought),
        ('by_payment_method', payment, 3, 'begin_checkout', carted BETWEEN viewed AND checked_out),
        ('by_payment_method', payment, 4, 'purchase', carted BETWEEN viewed AND checked_out AND checked_out <= bought),
        ('login_subfunnel', 'all', 1, 'login_prompt_view', prompted IS NOT NULL),
        ('login_subfunnel', 'all', 2, 'login_method_select', prompted <= chose)
    ) steps(funnel_type, segment, step_number, step_name, reached)
    GROUP BY ALL
)
SELECT
    *,
    round((sessions * 100 / nullif(first(sessions) OVER funnel, 0))::DECIMAL(30, 9), 2)::DOUBLE AS pct_of_step1,
    round(((1 - sessions / nullif(lag(sessions) OVER funnel, 0)) * 100)::DECIMAL(30, 9), 2)::DOUBLE
        AS dropoff_from_prev_pct
FROM counts
WINDOW funnel AS (PARTITION BY event_date, funnel_type, segment ORDER BY step_number)
QUALIFY funnel_type <> 'by_payment_method' OR first(sessions) OVER funnel > 0
