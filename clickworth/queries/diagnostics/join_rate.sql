SELECT
    ['date', 'device', 'all'][grouping(data_date, device)] AS level,
    data_date,
    device,
    ifnull(sum(clicks), 0)::BIGINT AS clicks,
    ifnull(sum(clicks) FILTER (sessions > 0), 0)::BIGINT AS matched_clicks,
    matched_clicks / sum(clicks) AS rate,
    ifnull(rate < 0.5, false) AS flagged
FROM (FROM {{search_buckets}} LEFT JOIN {{outcome_buckets}} USING (page, data_date, device))
GROUP BY GROUPING SETS ((), (data_date), (device))
