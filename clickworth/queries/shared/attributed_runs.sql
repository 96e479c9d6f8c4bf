-- The attribution table of each run in the caller's run_clicks and run_outcomes.
SELECT
    run, query, page, intent, clicks,
    round(sessions + 1e-7, 2) AS att_sessions,
    round(conversions + 1e-7, 4) AS att_conversions,
    round(revenue + sign(revenue) * 1e-7, 2) AS att_revenue,
    candidates AS candidates_on_page,
    round(mean_competitors + 1e-7, 1) AS avg_competitors_per_bucket,
    if(candidates <= 3 AND clicks >= 10, 'HIGH', if(candidates >= 11 OR clicks < 5, 'LOW', 'MEDIUM')) AS confidence
FROM (SELECT *, greatest(measured, conversions * value_per_conversion) AS revenue FROM {{rescaled_runs}})
