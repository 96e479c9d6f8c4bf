WITH plain AS (
    SELECT *, clicks / sum(clicks) OVER (PARTITION BY page) AS share
    FROM {{keyword_attribution}}
    LEFT JOIN {{page_outcome_totals}} USING (page)
)
SELECT
    query, page, intent, clicks, att_conversions, att_revenue,
    ifnull(round(share * total_conversions + 1e-7, 4), 0) AS uniform_conversions,
    ifnull(round(share * total_revenue + sign(total_revenue) * 1e-7, 2), 0) AS uniform_revenue,
    round(ifnull(att_revenue, 0) - uniform_revenue, 2) AS revenue_shift
FROM plain
