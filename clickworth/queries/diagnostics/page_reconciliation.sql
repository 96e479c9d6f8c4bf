WITH attributed AS (SELECT page, sum(COLUMNS('^att_')) FROM {{zero_filled_table}} GROUP BY page),
metrics AS (
    SELECT
        page,
        candidates_on_page,
        unnest(['sessions', 'conversions', 'revenue']) AS metric,
        unnest([total_sessions, total_conversions, total_revenue]) AS measured,
        unnest([att_sessions, att_conversions, att_revenue]) AS credited,
        unnest([sessions_factor, conversions_factor, revenue_factor]) AS factor
    FROM {{page_outcome_totals}}
    FULL JOIN attributed USING (page)
    LEFT JOIN (SELECT page, candidates_on_page, COLUMNS('_factor$') FROM {{page_scale_factors}}) USING (page)
)
SELECT
    page, metric, ifnull(measured, 0) AS analytics_total, ifnull(credited, 0) AS attributed_total,
    round(analytics_total - attributed_total + sign(analytics_total - attributed_total) * 1e-7, 4) AS unattributed,
    CASE
        WHEN analytics_total = 0 THEN 'no_outcome'
        WHEN candidates_on_page IS NULL THEN 'no_kept_query'
        WHEN factor IS NULL THEN 'nothing_matched'
        ELSE 'conserved'
    END AS status
FROM metrics
