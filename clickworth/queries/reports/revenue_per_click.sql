WITH rated AS (
    SELECT
        query, page, intent, clicks, att_revenue, confidence, round(att_revenue / clicks + 1e-7, 2) AS revenue_per_click
    FROM {{keyword_attribution}}
)
SELECT *, CASE WHEN revenue_per_click IS NOT NULL THEN (
    SELECT count(*) FROM rated AS rival
    WHERE rival.intent = 'branded' AND rival.revenue_per_click < own.revenue_per_click
) END AS branded_rows_beaten
FROM rated AS own
