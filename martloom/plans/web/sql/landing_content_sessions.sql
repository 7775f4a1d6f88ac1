-- The true number of sessions per day, landing page and ad content.
SELECT event_date, landing_url, content, count(*) AS sessions
FROM {{landing_sessions}}
GROUP BY ALL
