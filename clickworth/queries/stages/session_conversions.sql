SELECT user_pseudo_id, session_id, conversions, revenue FROM {{sessionize}}
