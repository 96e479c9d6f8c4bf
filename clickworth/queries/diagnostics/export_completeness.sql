WITH dated AS {{dated_rows}},
calendar AS (
    SELECT source, unnest(generate_series(min(data_date), max(data_date), INTERVAL 1 DAY))::DATE AS data_date
    FROM dated
    GROUP BY source
)
SELECT
    source, data_date, count(load_date) AS row_count, count(*) FILTER (load_date - data_date > 3) AS late_rows,
    late_rows / nullif(row_count, 0) AS late_share, max(load_date - data_date) AS max_lag_days
FROM calendar
LEFT JOIN dated USING (source, data_date)
GROUP BY source, data_date
