WITH run_clicks AS {{standard_clicks}}, run_outcomes AS {{standard_outcomes}}
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
