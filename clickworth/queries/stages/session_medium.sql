SELECT user_pseudo_id, session_id, medium FROM {{sessionize}}
