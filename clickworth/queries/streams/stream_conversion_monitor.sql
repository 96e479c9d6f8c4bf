SELECT
    date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, event_name,
    count(*) AS conversions, count(*) FILTER (event_value = 0) AS without_value, sum(event_value) AS revenue
FROM {{streamed_events}}
WHERE {{is_conversion}}
GROUP BY ALL
