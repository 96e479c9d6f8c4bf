SELECT user_pseudo_id, event_timestamp, event_name, ecommerce.purchase_revenue, event_value FROM {{window_events}}
