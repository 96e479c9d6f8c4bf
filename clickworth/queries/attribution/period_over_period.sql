WITH run_dates AS (SELECT unnest([DATE '2024-01-04', DATE '2024-02-01']) AS run_date),
periods AS (
    SELECT run_date, query, intent, sum(clicks)::BIGINT AS clicks, ifnull(sum(att_revenue), 0) AS revenue
    FROM {{snapshots}}
    GROUP BY ALL
)
SELECT
    query,
    intent,
    CASE WHEN earlier.clicks IS NULL THEN 'new' WHEN later.clicks IS NULL THEN 'lost' ELSE 'both' END AS status,
    ifnull(later.clicks, 0) AS clicks,
    ifnull(earlier.clicks, 0) AS previous_clicks,
    ifnull(later.revenue, 0) AS att_revenue,
    ifnull(earlier.revenue, 0) AS previous_revenue,
    round(att_revenue - previous_revenue, 2) AS revenue_change,
    revenue_change / nullif(previous_revenue, 0) AS revenue_growth
FROM (FROM periods WHERE run_date = DATE '2024-02-01') AS later
FULL JOIN (FROM periods WHERE run_date = DATE '2024-01-04') AS earlier USING (query, intent)
