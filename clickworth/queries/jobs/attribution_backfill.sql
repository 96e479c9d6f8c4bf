WITH run_dates AS (SELECT DATE '2024-01-04' + 7 * week::INTEGER AS run_date FROM range(5) AS weeks (week))
FROM {{snapshots}}
