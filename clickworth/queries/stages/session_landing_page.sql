SELECT user_pseudo_id, session_id, landing_page FROM {{sessionize}}
