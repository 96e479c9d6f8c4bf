-- The sessions of each run in the caller's run_events.
SELECT
    run,
    user_pseudo_id,
    session_id,
    first(data_date ORDER BY event_timestamp, data_date) AS data_date,
    first(device ORDER BY device IS NULL, event_timestamp, device) AS device,
    first(page ORDER BY page IS NULL, event_timestamp, page) AS landing_page,
    first(medium ORDER BY medium IS NULL, event_name <> 'session_start', event_timestamp, medium) AS medium,
    count(*) AS events,
    count(*) FILTER (converts) AS conversions,
    ifnull(sum(event_value) FILTER (converts), 0) AS revenue
FROM run_events
WHERE session_id IS NOT NULL
GROUP BY run, user_pseudo_id, session_id
