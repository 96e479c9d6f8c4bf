SELECT
    position, DATE '2024-01-02' AS window_start, DATE '2024-01-29' AS window_end,
    * EXCLUDE (position, avg_competitors_per_bucket)
FROM {{ranked_table}}
WHERE position <= 200
