WITH shares AS (
    SELECT
        page, data_date, device,
        CASE WHEN ifnull(query, '') = '' THEN 'hidden' WHEN confidence IS NULL THEN 'tail' ELSE 'kept' END AS kind,
        clicks / sum(clicks) OVER (PARTITION BY page, data_date, device) AS share
    FROM {{keyed_search}}
    LEFT JOIN (SELECT query, page, confidence FROM {{keyword_attribution}}) USING (query, page)
    WHERE is_web AND clicks > 0
)
SELECT
    page,
    sum(revenue * ifnull(share, 1)) AS total_revenue,
    ifnull(sum(revenue * share) FILTER (kind = 'kept'), 0) AS kept_revenue,
    ifnull(sum(revenue * share) FILTER (kind = 'tail'), 0) AS long_tail_revenue,
    ifnull(sum(revenue * share) FILTER (kind = 'hidden'), 0) AS hidden_revenue,
    ifnull(sum(revenue) FILTER (kind IS NULL), 0) AS unmatched_revenue
FROM {{outcome_buckets}}
LEFT JOIN shares USING (page, data_date, device)
GROUP BY page
