SELECT
    event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT (user_pseudo_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions,
    min(data_date) AS first_date, max(data_date) AS last_date, converts AS is_conversion
FROM {{window_events}}
GROUP BY ALL
