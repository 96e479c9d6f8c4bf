SELECT
    event_date, event_timestamp, event_name, user_pseudo_id, device.category AS device, device.operating_system,
    geo.country, ecommerce.purchase_revenue, ecommerce.transaction_id, len(event_params) AS parameters,
    session_traffic_source_last_click.*, load_date
FROM analytics_export
WHERE regexp_full_match(event_date, '[0-9]{8}') AND event_date BETWEEN '20240102' AND '20240129'
