-- The attribution table with every row's position.
SELECT
    row_number() OVER (ORDER BY att_revenue DESC, att_conversions DESC, att_sessions DESC, query, page) AS position, *
FROM {{keyword_attribution}}
