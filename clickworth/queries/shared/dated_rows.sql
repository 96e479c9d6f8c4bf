-- The day and load day of every row of both exports that has a usable day.
SELECT 'search' AS source, data_date, load_date FROM search_export
UNION ALL
SELECT 'analytics', data_date, load_date FROM {{daily_events}} WHERE data_date IS NOT NULL
