-- The organic sessions of the caller's run_events, as run_outcomes.
SELECT run, landing_page AS page, data_date::TEXT || device AS bucket, conversions, revenue
FROM {{run_sessions}}
WHERE lower(medium) = 'organic' AND landing_page IS NOT NULL
