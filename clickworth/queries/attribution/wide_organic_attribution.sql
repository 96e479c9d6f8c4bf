WITH run_clicks AS {{standard_clicks}},
run_events AS (
    SELECT * REPLACE (
        CASE
            WHEN lower(medium) IN ('organic', 'organic search')
                OR lower(session_traffic_source_last_click.channel_group) = 'organic search' THEN 'organic'
        END AS medium
    )
    FROM {{window_events}}
),
run_outcomes AS {{organic_run_sessions}}
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
