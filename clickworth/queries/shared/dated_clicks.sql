-- The run_clicks of the default settings, for all dates.
SELECT
    0 AS run, *, data_date::TEXT || device AS bucket, {{standard_weight}} AS weight,
    5 AS min_clicks, 0::DOUBLE AS value_per_conversion
FROM (SELECT *, {{standard_intent}} AS intent FROM {{visible_clicks}})
WHERE page IS NOT NULL AND device IS NOT NULL
