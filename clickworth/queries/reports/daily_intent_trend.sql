SELECT
    data_date, device, intent, sum(clicks)::BIGINT AS clicks,
    sum(raw_sessions * ifnull(sessions_factor, 0)) AS att_sessions,
    sum(raw_conversions * ifnull(conversions_factor, 0)) AS att_conversions,
    sum(raw_revenue * ifnull(revenue_factor, 0)) AS att_revenue
FROM {{allocate_outcomes}}
JOIN {{page_scale_factors}} USING (page)
SEMI JOIN {{query_page_rollup}} USING (query, page)
GROUP BY ALL
