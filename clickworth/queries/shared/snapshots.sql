-- The attribution table as of each run_date in the caller's run_dates.
WITH run_clicks AS (
    SELECT * REPLACE (run_date AS run)
    FROM {{dated_clicks}}
    JOIN run_dates ON run_date - data_date BETWEEN 3 AND 30
),
run_events AS (
    SELECT run_date AS run, *, {{is_conversion}} AS converts
    FROM {{daily_events}}
    JOIN run_dates ON run_date - data_date BETWEEN 3 AND 30
),
run_outcomes AS {{organic_run_sessions}}
SELECT * RENAME (run AS run_date) FROM {{attributed_runs}}
