WITH run_clicks AS {{standard_clicks}},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_name, ecommerce.transaction_id
        ORDER BY event_timestamp, event_value DESC, user_pseudo_id NULLS LAST, session_id NULLS LAST
    ) AS report
    FROM {{window_events}}
),
run_events AS (
    SELECT * REPLACE (
        converts AND (event_name <> 'purchase' OR ifnull(ecommerce.transaction_id, '') = '' OR report = 1) AS converts
    )
    FROM numbered
),
run_outcomes AS {{organic_run_sessions}}
SELECT * EXCLUDE (run) FROM {{attributed_runs}}
