-- Winning market ads that mention pillows.
SELECT
    (row_number() OVER (ORDER BY running_days DESC, ad_id, page_name, body_text))::INTEGER AS place,
    ad_id, page_name, running_days, body_text
FROM market_ads
WHERE is_active AND running_days BETWEEN 30 AND 59 AND contains(lower(concat(page_name, ' ', body_text)), 'pillow')
QUALIFY place <= 200
