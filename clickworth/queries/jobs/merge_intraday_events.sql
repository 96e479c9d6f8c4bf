SELECT
    data_date, event_name, origin,
    count(*) AS events, count(DISTINCT user_pseudo_id) AS users, sum(event_value) AS event_value
FROM (
    SELECT 'daily' AS origin, * FROM {{daily_events}}
    UNION ALL BY NAME
    SELECT 'intraday' AS origin, * FROM {{streamed_events}} ANTI JOIN analytics_export USING (event_date)
)
WHERE data_date IS NOT NULL
GROUP BY ALL
