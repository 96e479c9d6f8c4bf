SELECT page, data_date, device, sum(weighted_clicks) AS bucket_weight, count(*) AS bucket_queries
FROM {{weight_clicks}}
GROUP BY ALL
