SELECT
    page, count(*) AS candidates_on_page, sum(clicks)::BIGINT AS clicks, sum(att_revenue) AS att_revenue,
    sum(att_revenue) / nullif(sum(sum(att_revenue)) OVER (), 0) AS revenue_share,
    first(query ORDER BY clicks DESC, query) AS top_query
FROM {{zero_filled_table}}
GROUP BY page
QUALIFY bool_and(confidence = 'LOW')
