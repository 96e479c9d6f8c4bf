SELECT query, page, data_date, device, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM {{visible_clicks}}
GROUP BY ALL
