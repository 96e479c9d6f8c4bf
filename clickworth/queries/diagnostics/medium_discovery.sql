SELECT
    medium, medium IS NOT DISTINCT FROM 'organic' AS is_organic,
    count(*) AS sessions, sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue,
    count(*) FILTER (has_start_medium) AS from_session_start,
    count(*) FILTER (has_organic_event) AS with_organic_event,
    count(*) - count(landing_page) AS without_landing_page
FROM (SELECT * REPLACE (lower(medium) AS medium) FROM {{traced_sessions}})
GROUP BY medium
