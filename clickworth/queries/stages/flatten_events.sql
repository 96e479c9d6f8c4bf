SELECT user_pseudo_id, session_id, data_date, device, page, event_name, event_timestamp, medium, event_value
FROM {{window_events}}
