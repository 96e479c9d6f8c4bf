SELECT
    query, page, data_date, device, intent, clicks, bucket_queries,
    sessions IS NOT NULL AS matched,
    ifnull(share * sessions, 0) AS raw_sessions,
    ifnull(share * conversions, 0) AS raw_conversions,
    ifnull(share * revenue, 0) AS raw_revenue
FROM {{click_share}}
LEFT JOIN {{outcome_buckets}} USING (page, data_date, device)
