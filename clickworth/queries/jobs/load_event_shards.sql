SELECT
    event_date,
    CASE WHEN data_date IS NULL THEN 'quarantined' WHEN {{in_window}} THEN 'in_window' ELSE 'outside_window' END
        AS status,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users,
    ifnull(sum(len(event_params)), 0)::BIGINT AS param_entries,
    ifnull(sum(ecommerce.purchase_revenue), 0) AS purchase_revenue,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM {{daily_events}}
GROUP BY ALL
