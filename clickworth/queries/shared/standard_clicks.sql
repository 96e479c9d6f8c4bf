-- The run_clicks of the default run.
FROM {{dated_clicks}} WHERE {{in_window}}
