-- The window's sessions with further facts about their events.
SELECT * EXCLUDE (visitor, visit)
FROM {{sessionize}}
JOIN (
    SELECT
        user_pseudo_id AS visitor, session_id AS visit, min(event_timestamp) AS began,
        count(medium) FILTER (event_name = 'session_start') > 0 AS has_start_medium,
        count(*) FILTER (lower(medium) = 'organic') > 0 AS has_organic_event
    FROM {{window_events}}
    GROUP BY ALL
) ON visit = session_id AND visitor IS NOT DISTINCT FROM user_pseudo_id
