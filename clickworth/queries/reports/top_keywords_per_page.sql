SELECT
    page,
    row_number() OVER (PARTITION BY page ORDER BY att_conversions DESC, att_revenue DESC, clicks DESC, query)
        AS position,
    query, intent, clicks, att_conversions, att_revenue,
    att_conversions / sum(att_conversions) OVER (PARTITION BY page) AS conversions_share,
    confidence
FROM {{keyword_attribution}}
WHERE att_conversions > 0
QUALIFY position <= 3
