-- Every event of the streamed export once, flattened.
WITH raw_events AS (SELECT DISTINCT * EXCLUDE (received_at) FROM analytics_intraday)
FROM {{flat_rows}}
