-- The active ads with "still" in their name, by spend.
SELECT (rank() OVER (ORDER BY round(spend_krw, 6) DESC, ad_id))::INTEGER AS place, *
FROM {{creative_gallery}}
WHERE effective_status = 'ACTIVE' AND contains(lower(ad_name), 'still')
