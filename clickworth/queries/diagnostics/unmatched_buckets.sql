WITH sides AS (
    SELECT 'search' AS side, page, data_date, device, sum(clicks)::BIGINT AS clicks FROM {{search_buckets}} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'analytics' AS side, * FROM {{outcome_buckets}}
),
compared AS (
    SELECT *, (
        SELECT max(CASE WHEN other.data_date <> own.data_date THEN 1 WHEN other.device = own.device THEN 3 ELSE 2 END)
        FROM sides AS other
        WHERE other.side <> own.side AND other.page = own.page
    ) AS signals_met
    FROM sides AS own
)
SELECT
    side, page, data_date, device,
    if(page IS NULL OR device IS NULL, 'null_key', ['page', 'date', 'device'][1 + ifnull(signals_met, 0)]) AS cause,
    clicks, sessions, revenue
FROM compared
WHERE signals_met IS DISTINCT FROM 3
