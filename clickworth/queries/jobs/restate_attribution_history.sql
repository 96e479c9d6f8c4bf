WITH copies AS (
    SELECT *, 0::BIGINT AS revision FROM search_export UNION ALL BY NAME FROM search_revisions WHERE revision > 0
),
earlier AS {{attribution_backfill}},
later AS (
    WITH search_export AS (FROM copies QUALIFY revision = max(revision) OVER (PARTITION BY data_date))
    FROM {{attribution_backfill}}
)
SELECT
    run_date,
    query,
    page,
    CASE
        WHEN earlier.clicks IS NULL THEN 'added'
        WHEN later.clicks IS NULL THEN 'removed'
        WHEN later.clicks <> earlier.clicks OR later.confidence <> earlier.confidence
            OR later.att_sessions IS DISTINCT FROM earlier.att_sessions
            OR later.att_conversions IS DISTINCT FROM earlier.att_conversions
            OR later.att_revenue IS DISTINCT FROM earlier.att_revenue THEN 'changed'
        ELSE 'same'
    END AS change,
    later.clicks, later.att_sessions, later.att_conversions, later.att_revenue, later.confidence,
    earlier.clicks AS previous_clicks, earlier.att_revenue AS previous_revenue
FROM later
FULL JOIN earlier USING (run_date, query, page)
