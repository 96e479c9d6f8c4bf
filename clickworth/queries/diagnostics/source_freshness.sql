SELECT
    source, max(data_date) AS latest_date, DATE '2024-02-01' - latest_date AS days_behind,
    ifnull(days_behind <= 3, false) AS reaches_window_end
FROM (SELECT unnest(['search', 'analytics']) AS source)
LEFT JOIN {{dated_rows}} USING (source)
GROUP BY source
