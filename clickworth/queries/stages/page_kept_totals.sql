SELECT page, count(*) AS candidates_on_page, sum(COLUMNS('^raw_(.*)')) AS "kept_\1"
FROM {{query_page_rollup}}
GROUP BY page
