-- Every row of the daily export, flattened.
WITH raw_events AS (FROM analytics_export)
FROM {{flat_rows}}
