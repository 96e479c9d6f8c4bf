-- The window's events, as the run_events of a single run.
SELECT 0 AS run, *, {{is_conversion}} AS converts FROM {{daily_events}} WHERE {{in_window}}
