WITH run_clicks AS (SELECT * REPLACE ({{relaxed_page}} AS page) FROM {{standard_clicks}}),
run_events AS (SELECT * REPLACE ({{relaxed_page}} AS page) FROM {{window_events}}),
run_outcomes AS {{organic_run_sessions}}
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
