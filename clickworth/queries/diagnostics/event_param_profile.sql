WITH numbered AS (
    SELECT row_number() OVER () AS event, count(*) OVER (PARTITION BY event_name) AS named, event_name, event_params
    FROM {{window_events}}
),
entries AS (
    SELECT *, count(*) OVER (PARTITION BY event, key) AS uses
    FROM (SELECT event, named, event_name, unnest(event_params, recursive := true) FROM numbered)
    WHERE key IS NOT NULL
)
SELECT
    event_name,
    key AS param_key,
    count(DISTINCT event) AS events_with_key,
    count(DISTINCT event) FILTER (uses > 1) AS events_repeating_key,
    max(named) - events_with_key AS events_without_key,
    count(string_value) AS string_entries,
    count(int_value) AS int_entries,
    count(double_value) AS double_entries,
    count(*) FILTER (string_value IS NULL AND int_value IS NULL AND double_value IS NULL) AS empty_entries
FROM entries
GROUP BY event_name, key
