WITH run_events AS (
    SELECT 0 AS run, *, {{is_conversion}} AS converts FROM {{streamed_events}} WHERE data_date IS NOT NULL
)
SELECT * EXCLUDE (run) FROM {{run_sessions}}
