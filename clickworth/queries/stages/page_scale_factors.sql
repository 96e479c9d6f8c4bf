SELECT
    kept.*,
    ifnull(totals.total_sessions, 0) AS total_sessions,
    ifnull(totals.total_conversions, 0) AS total_conversions,
    ifnull(totals.total_revenue, 0) AS total_revenue,
    totals.total_sessions / nullif(kept_sessions, 0) AS sessions_factor,
    totals.total_conversions / nullif(kept_conversions, 0) AS conversions_factor,
    totals.total_revenue / nullif(kept_revenue, 0) AS revenue_factor
FROM {{page_kept_totals}} AS kept
LEFT JOIN {{page_outcome_totals}} AS totals USING (page)
