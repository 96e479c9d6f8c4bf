-- The run_outcomes of the default run.
WITH run_events AS {{window_events}}
FROM {{organic_run_sessions}}
