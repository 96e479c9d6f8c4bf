WITH run_events AS (
    SELECT 0 AS run, *, {{is_conversion}} AS converts FROM {{daily_events}} WHERE data_date IS NOT NULL
),
loads AS (
    SELECT user_pseudo_id AS visitor, session_id AS visit,
        min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM run_events
    GROUP BY ALL
)
SELECT * EXCLUDE (run, visitor, visit)
FROM {{run_sessions}}
JOIN loads ON visit = session_id AND visitor IS NOT DISTINCT FROM user_pseudo_id
