SELECT
    page, count(*) FILTER (confidence = 'HIGH') AS high_rows, sum(clicks)::BIGINT AS clicks,
    sum(att_sessions) AS att_sessions, ifnull(max(total_conversions), 0) AS analytics_conversions
FROM {{zero_filled_table}}
LEFT JOIN {{page_outcome_totals}} USING (page)
GROUP BY page
HAVING high_rows > 0 AND bool_and(att_conversions = 0)
