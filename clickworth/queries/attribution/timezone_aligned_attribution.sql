WITH run_clicks AS {{standard_clicks}},
redated AS (
    SELECT * REPLACE ((make_timestamp(event_timestamp) - INTERVAL 8 HOUR)::DATE AS data_date) FROM {{daily_events}}
),
run_events AS (SELECT 0 AS run, *, {{is_conversion}} AS converts FROM redated WHERE {{in_window}}),
run_outcomes AS {{organic_run_sessions}}
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
