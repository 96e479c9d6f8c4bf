WITH run_clicks AS {{standard_clicks}}, run_outcomes AS {{standard_outcomes}}
SELECT
    query, page, won_s AS raw_sessions, won_c AS raw_conversions, won_r AS raw_revenue,
    sessions AS att_sessions, conversions AS att_conversions, measured AS att_revenue
FROM {{rescaled_runs}}
