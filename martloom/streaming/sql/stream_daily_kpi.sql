-- The live KPI table once all events have arrived.
SELECT * EXCLUDE (cvr_user_pct, aov, cart_abandonment_pct) FROM {{daily_kpi}}
