SELECT source, url, page, count(*) AS row_count
FROM (
    SELECT 'search' AS source, url, page FROM {{keyed_search}}
    UNION ALL
    SELECT 'analytics', url, page FROM {{daily_events}}
)
WHERE url IS NOT NULL
GROUP BY ALL
