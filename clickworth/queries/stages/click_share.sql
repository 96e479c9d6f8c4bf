SELECT
    query, page, data_date, device, intent, clicks, weighted_clicks, bucket_weight, bucket_queries,
    weighted_clicks / bucket_weight AS share
FROM {{weight_clicks}}
JOIN {{bucket_totals}} USING (page, data_date, device)
