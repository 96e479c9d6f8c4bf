WITH home AS (
    SELECT query, page, intent, sum(clicks)::BIGINT AS clicks
    FROM {{standard_clicks}}
    WHERE page LIKE '%://%' AND regexp_full_match(page[instr(page, '://') + 3:], '[^/#]*')
    GROUP BY ALL
    HAVING sum(clicks) >= 5
)
SELECT query, page, clicks, count(*) AS branded_outranked, {{has_negative_term}} AS vetoed
FROM home
JOIN (SELECT page, clicks AS branded_clicks FROM home WHERE intent = 'branded') USING (page)
WHERE intent = 'informational' AND clicks > branded_clicks
GROUP BY ALL
