SELECT
    landing_page AS page,
    count(*) AS total_sessions, sum(conversions)::BIGINT AS total_conversions, sum(revenue) AS total_revenue
FROM {{organic_sessions}}
GROUP BY ALL
