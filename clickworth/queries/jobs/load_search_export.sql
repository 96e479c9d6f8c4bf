SELECT
    data_date,
    CASE
        WHEN NOT is_web THEN 'not_web'
        WHEN clicks <= 0 THEN 'no_clicks'
        WHEN ifnull(query, '') = '' THEN 'no_query'
        WHEN url IS NULL THEN 'no_url'
        WHEN device IS NULL THEN 'no_device'
        ELSE 'loaded'
    END AS status,
    count(*) AS row_count, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM {{keyed_search}}
GROUP BY ALL
