WITH subsets AS (SELECT unnest(['page', 'page_date', 'page_device', 'page_date_device']) AS signals),
run_clicks AS (
    SELECT * REPLACE (
        signals AS run,
        if(signals LIKE '%date%', data_date::TEXT, '') || if(signals LIKE '%device', device, '') AS bucket
    )
    FROM {{standard_clicks}}, subsets
),
run_outcomes AS (
    SELECT
        signals AS run, landing_page AS page, conversions, revenue,
        if(signals LIKE '%date%', data_date::TEXT, '') || if(signals LIKE '%device', device, '') AS bucket
    FROM {{organic_sessions}}, subsets
)
SELECT * EXCLUDE (intent, candidates_on_page, confidence) RENAME (run AS signals) FROM {{attributed_runs}}
