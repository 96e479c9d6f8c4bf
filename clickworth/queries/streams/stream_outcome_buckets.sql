SELECT
    landing_page AS page, data_date, device,
    count(*) AS sessions, sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue
FROM {{stream_sessions}}
WHERE lower(medium) = 'organic' AND landing_page IS NOT NULL
GROUP BY ALL
