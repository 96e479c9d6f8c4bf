WITH kept AS (FROM {{search_buckets}} SEMI JOIN {{keyword_attribution}} USING (query, page)),
staged AS (
    SELECT event_value, CASE
        WHEN e.session_id IS NULL THEN 'no_session_id'
        WHEN lower(s.medium) IS DISTINCT FROM 'organic' THEN 'not_organic'
        WHEN landing_page IS NULL THEN 'no_landing_page'
        WHEN landing_page NOT IN (SELECT page FROM kept) THEN 'no_kept_query'
        WHEN NOT EXISTS (
            FROM kept WHERE kept.page = landing_page AND kept.data_date = s.data_date AND kept.device = s.device
        ) THEN 'unmatched_bucket'
        ELSE 'matched'
    END AS stage
    FROM {{window_events}} AS e
    LEFT JOIN {{sessionize}} AS s
        ON s.session_id = e.session_id AND s.user_pseudo_id IS NOT DISTINCT FROM e.user_pseudo_id
    WHERE converts
)
SELECT
    stage, count(event_value) AS conversions, ifnull(sum(event_value), 0) AS revenue,
    revenue / nullif(sum(sum(event_value)) OVER (), 0) AS revenue_share
FROM (
    SELECT unnest(['no_session_id', 'not_organic', 'no_landing_page', 'no_kept_query', 'unmatched_bucket', 'matched'])
) AS stages (stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
