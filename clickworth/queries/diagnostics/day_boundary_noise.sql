SELECT
    data_date, count(*) AS sessions, count(*) FILTER (shifted) AS shifted_sessions,
    shifted_sessions / sessions AS shifted_share,
    sum(revenue) AS revenue, ifnull(sum(revenue) FILTER (shifted), 0) AS shifted_revenue
FROM (SELECT *, (make_timestamp(began) - INTERVAL 8 HOUR)::DATE <> data_date AS shifted FROM {{traced_sessions}})
WHERE lower(medium) = 'organic' AND landing_page IS NOT NULL
GROUP BY data_date
