WITH goals AS (
    SELECT unnest(['form_submit', 'generate_lead', 'purchase', 'trial_start', 'subscription_purchase', 'signup'])
        AS goal
),
run_clicks AS (SELECT * REPLACE (goal AS run) FROM {{standard_clicks}}, goals),
run_events AS (SELECT * REPLACE (goal AS run, event_name = goal AS converts) FROM {{window_events}}, goals),
run_outcomes AS {{organic_run_sessions}}
SELECT run AS event_name, query, page, intent, clicks, att_conversions, att_revenue, confidence
FROM {{attributed_runs}}
SEMI JOIN (FROM {{rescaled_runs}} WHERE conversions > 0) USING (run, query, page)
