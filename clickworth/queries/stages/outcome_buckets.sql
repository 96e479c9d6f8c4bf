SELECT
    landing_page AS page, data_date, device,
    count(*) AS sessions, sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue
FROM {{organic_sessions}}
GROUP BY ALL
