SELECT
    query, {{standard_intent}} AS intent, sum(clicks)::BIGINT AS clicks,
    (sum(sum(clicks)) OVER ())::BIGINT AS total_clicks
FROM {{visible_clicks}}
GROUP BY query
QUALIFY sum(clicks) * 200 >= total_clicks
