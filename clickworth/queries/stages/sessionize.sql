WITH run_events AS {{window_events}}
SELECT * EXCLUDE (run) FROM {{run_sessions}}
