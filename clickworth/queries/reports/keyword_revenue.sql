WITH queries AS (
    SELECT
        query, intent, count(*) AS pages, arg_min(page, position) AS best_page, sum(clicks)::BIGINT AS clicks,
        round(ifnull(sum(COLUMNS('^att_.*')), 0), 4) AS "\0"
    FROM {{ranked_table}}
    GROUP BY query, intent
)
SELECT
    query,
    row_number() OVER (ORDER BY att_revenue DESC, att_conversions DESC, att_sessions DESC, query) AS position,
    * EXCLUDE (query)
FROM queries
