WITH loads AS (SELECT unnest([DATE '2024-01-30', DATE '2024-02-01']) AS run),
run_clicks AS (
    SELECT clicked.* REPLACE (loads.run AS run)
    FROM {{dated_clicks}} AS clicked, loads
    WHERE data_date BETWEEN DATE '2024-01-03' AND DATE '2024-01-30'
),
daily AS (FROM {{daily_events}} JOIN loads ON load_date <= run),
streamed AS (FROM (FROM {{streamed_events}}, loads) ANTI JOIN daily USING (run, data_date)),
run_events AS (
    SELECT *, {{is_conversion}} AS converts
    FROM (FROM daily UNION ALL BY NAME FROM streamed)
    WHERE data_date BETWEEN DATE '2024-01-03' AND DATE '2024-01-30'
),
run_outcomes AS {{organic_run_sessions}}
SELECT * RENAME (run AS loaded_through) FROM {{attributed_runs}}
