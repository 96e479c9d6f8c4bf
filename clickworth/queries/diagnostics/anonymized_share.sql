SELECT
    if(grouping(page) = 1, 'all', 'page') AS level,
    page,
    ifnull(sum(clicks), 0)::BIGINT AS clicks,
    ifnull(sum(clicks) FILTER (ifnull(query, '') = ''), 0)::BIGINT AS hidden_clicks,
    hidden_clicks / sum(clicks) AS hidden_share
FROM {{keyed_search}}
WHERE {{in_window}} AND is_web AND clicks > 0
GROUP BY ROLLUP (page)
