-- The elements of all readable search responses, with their eight figures in ``numbers``.
WITH bodies AS (
    SELECT
        *,
        try_cast(payload AS JSON) AS body,
        if(report = 'shopping_terms' AND json_type(body) = 'ARRAY', body, body -> 'data') AS items
    FROM search_reports
),
elements AS (
    SELECT *, report = 'shopping_terms' AS is_term, unnest(items -> '$[*]') AS item FROM bodies
)
SELECT *, [
    if(json_type(field) = 'DOUBLE' OR regexp_full_match(field ->> '$', '-?[0-9]+(\.[0-9]+)?'), (field ->>
        '$')::DOUBLE, 0)
    FOR field IN [
        item.impCnt,
        item.clkCnt,
        item.salesAmt,
        if(is_term AND (item ->> 'purchaseCcnt') IS NULL, item.ccnt, item.purchaseCcnt),
        if(is_term AND (item ->> 'purchaseConvAmt') IS NULL, item.convAmt, item.purchaseConvAmt),
        item.ctr,
        item.cpc,
        item.avgRnk
    ]
] AS numbers
FROM elements
