WITH run_dates AS (SELECT unnest([DATE '2024-01-31', DATE '2024-02-01']) AS run_date),
run_clicks AS (
    SELECT * REPLACE (run_date AS run)
    FROM {{dated_clicks}}
    JOIN run_dates ON run_date - data_date BETWEEN 3 AND 30 AND load_date <= run_date
),
run_events AS (
    SELECT run_date AS run, *, {{is_conversion}} AS converts
    FROM {{daily_events}}
    JOIN run_dates ON run_date - data_date BETWEEN 3 AND 30 AND load_date <= run_date
),
run_outcomes AS {{organic_run_sessions}},
published AS {{attributed_runs}}
SELECT
    query,
    page,
    CASE
        WHEN earlier.run IS NULL THEN 'added'
        WHEN later.run IS NULL THEN 'removed'
        WHEN later.clicks <> earlier.clicks OR later.confidence <> earlier.confidence
            OR later.att_sessions IS DISTINCT FROM earlier.att_sessions
            OR later.att_conversions IS DISTINCT FROM earlier.att_conversions
            OR later.att_revenue IS DISTINCT FROM earlier.att_revenue THEN 'changed'
        ELSE 'same'
    END AS change,
    later.clicks, later.att_sessions, later.att_conversions, later.att_revenue, later.confidence,
    earlier.clicks AS previous_clicks, earlier.att_revenue AS previous_revenue
FROM (FROM published WHERE run = DATE '2024-02-01') AS later
FULL JOIN (FROM published WHERE run = DATE '2024-01-31') AS earlier USING (query, page)
